"""Built-in reports and jobs over a data directory, each a function of `(spark, data_dir)`.

A report is a plain DataFrame plan. A job processes all of its input, writes under `out_dir` and
returns what it wrote; without an `out_dir` it uses a temporary directory that is deleted when the
application exits. Next to each `queries` module, `<name>.sql` holds the equivalent DuckDB query.
"""
