"""DataFrame transformations and fitted models used to build the jobs in `plans`."""
