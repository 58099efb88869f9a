"""Streaming jobs that ingest Parquet files as they land in `<landing_dir>/<table name>/`.

Each job stores its checkpoint under `output_dir`. By default it processes all available files, stops and
returns its table; the next run resumes from the checkpoint. No job uses a watermark, since responses may
arrive days late and must still be processed.
"""
