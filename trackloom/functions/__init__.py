"""Row-level expressions that use only Spark built-in functions.

`documents` and `movement` build `Column` expressions. `scalars` and `vectors` build SQL strings for
`selectExpr`, `where` or `F.expr`: model expressions have hundreds of terms, and a SQL string needs only one
JVM call, whereas `Column` operators need several calls per term.
"""
