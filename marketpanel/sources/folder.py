"""Batch and streaming readers for a folder of landed payloads or exported tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.sources.files import HadoopFileSystem
from marketpanel.sources.schemas import Schema, to_ddl

CORRUPT_RECORD_COLUMN = "unreadable_line"
# Source file metadata for traced rows. Filters on these columns prune files without opening them.
FILE_METADATA_EXPRS = {
    "file": "_metadata.file_path",
    "modified": "unix_micros(_metadata.file_modification_time)",
}

_FORMATS = ("parquet", "jsonl")
# By default a file stream silently skips files that are a week older than the newest one.
UNLIMITED_FILE_AGE = "36500d"


class DataFolder:
    """A folder with one dataset per schema: `<name>.parquet` or `<name>.jsonl`.

    A dataset is a single file or a folder that collectors append files to. It is always read
    with the declared schema, so nothing is inferred and every run sees the same types.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)

    def holds(self, schema: Schema) -> bool:
        return self._entry(schema) is not None

    def path(self, schema: Schema) -> str:
        entry = self._entry(schema)
        if entry is None:
            raise FileNotFoundError(
                f"no {schema.name}.parquet or .jsonl in {self.root}"
            )
        return f"{self.root}/{entry}"

    def read(self, schema: Schema) -> DataFrame:
        """Read the dataset for `schema`, dropping corrupt records."""
        return drop_corrupt_records(self.deliveries(schema))

    def deliveries(self, schema: Schema, traced: bool = False) -> DataFrame:
        """Read all records. For JSON Lines, invalid lines are kept in a corrupt record column."""
        path = self.path(schema)
        metadata_cols = _file_metadata_columns() if traced else []
        if path.endswith(".jsonl"):
            return _parse_lines(
                self.spark.read.text(path).select("value", *metadata_cols), schema
            )
        reader = self.spark.read.schema(to_ddl(schema.columns))
        return reader.parquet(path).select(*schema.columns, *metadata_cols)

    def files(self, schema: Schema) -> DataFrame:
        """List each file's metadata and change fingerprint (`edition`) without opening it."""
        files_df = self.spark.read.format("binaryFile").load(self.path(schema))
        fingerprint = F.concat_ws(" bytes at ", "length", "modified")
        return files_df.select("length", *_file_metadata_columns()).select(
            *FILE_METADATA_EXPRS, fingerprint.alias("edition")
        )

    def stream(
        self,
        schema: Schema,
        files_per_batch: int | None = None,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream the same rows as `deliveries` as files arrive.

        Micro-batches are limited by `files_per_batch` if set, otherwise by `bytes_per_batch`.
        Remaining files are deferred to later batches.
        """
        entry = self.path(schema).rpartition("/")[2]
        # A file stream requires a folder or glob; a single-name glob also matches a single file.
        pattern = f"{self.root}/{{{entry}}}"
        reader = self.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        elif bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        if entry.endswith(".jsonl"):
            return _parse_lines(reader.text(pattern), schema)
        return (
            reader.schema(to_ddl(schema.columns))
            .parquet(pattern)
            .select(*schema.columns)
        )

    def _entry(self, schema: Schema) -> str | None:
        entries = (f"{schema.name}.{suffix}" for suffix in _FORMATS)
        return next(
            (name for name in entries if self._files.exists(f"{self.root}/{name}")),
            None,
        )


class LandingAsOf(DataFolder):
    """A point-in-time view of a landing folder for batch reads."""

    def __init__(self, folder: DataFolder, as_of: int) -> None:
        super().__init__(folder.spark, folder.root)
        self.time = as_of

    def files(self, schema: Schema) -> DataFrame:
        fingerprint = F.concat("edition", F.lit(f" as of {self.time}"))
        return super().files(schema).withColumn("edition", fingerprint)

    def deliveries(self, schema: Schema, traced: bool = False) -> DataFrame:
        df = super().deliveries(schema, traced)
        if "fetched_at" not in schema.columns:
            return df
        return df.filter(
            F.col("fetched_at").isNull() | (F.col("fetched_at") <= self.time)
        )


def drop_corrupt_records(df: DataFrame) -> DataFrame:
    """Filter out corrupt records and drop the corrupt record column, if present."""
    if CORRUPT_RECORD_COLUMN not in df.columns:
        return df
    return df.filter(F.col(CORRUPT_RECORD_COLUMN).isNull()).drop(CORRUPT_RECORD_COLUMN)


def _file_metadata_columns() -> list[Column]:
    return [F.expr(sql).alias(name) for name, sql in FILE_METADATA_EXPRS.items()]


def _parse_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    schema_ddl = to_ddl({**schema.columns, CORRUPT_RECORD_COLUMN: "string"})
    options = {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN, "timeZone": "UTC"}
    is_corrupt = " OR ".join(
        [
            f"{CORRUPT_RECORD_COLUMN} IS NOT NULL",
            *(f"`{c}` IS NULL" for c in schema.required),
        ]
    )
    corrupt_record = F.when(F.expr(is_corrupt), F.col("value"))
    extra_cols = lines.drop("value").columns
    # Wrap `from_json` in a generator so each line is parsed once, not again for every field filter.
    return (
        lines.filter(F.trim("value") != "")
        .select("*", F.inline(F.array(F.from_json("value", schema_ddl, options))))
        .select(
            *schema.columns, corrupt_record.alias(CORRUPT_RECORD_COLUMN), *extra_cols
        )
    )
