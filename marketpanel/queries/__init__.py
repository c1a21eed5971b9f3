"""Every job and analysis, exposed as a function that takes a SparkSession and a data directory.

A data directory is a read-only snapshot of landed payloads and table exports, one `<name>.parquet`
each. A job that writes gets a new store in the shared checkpoint directory, seeded from the
exports, and returns what it wrote there.

`sql/` has plain DuckDB SQL reference implementations of most queries; see `definitions`.
"""
