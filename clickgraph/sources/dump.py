"""The monthly pair dump and the headed CSV the preprocessing step writes.

Delimited files are read with every column as text and the pair columns are
picked and cast by name, so column order in the file does not matter.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.schemas import DUMP_SCHEMA, PAIR_SCHEMA

# Options that make a headed CSV round trip exact: quotes inside quoted fields
# are doubled and spaces at either end of a field are kept. Spark writes empty
# text as "" and a null as an empty field. On read, an empty field is null
# whatever nullValue says, so nullValue is set to the NUL character, which no
# title holds; that keeps "" as empty text.
CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_WRITE_OPTIONS = {**CSV_COMMON, "nullValue": ""}
CSV_READ_OPTIONS = {**CSV_COMMON, "nullValue": "\u0000", "multiLine": "true"}


def select_pairs(df: DataFrame) -> DataFrame:
    """Keep the four pair columns, chosen by name and cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PAIR_SCHEMA.fields])


def read_pairs_table(spark: SparkSession, path: str) -> DataFrame:
    """The dump stored as Parquet."""
    return select_pairs(spark.read.parquet(path))


def read_pairs_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A headed TSV dump; columns are bound by header name, never by position."""
    raw = (
        spark.read.option("header", "true")
        .option("sep", "\t")
        .option("inferSchema", "false")
        .option("quote", "")
        .csv(path)
    )
    return select_pairs(raw)


def write_pairs_csv(pairs: DataFrame, path: str, single_file: bool = True) -> None:
    """Write headed CSV with no index column, replacing what was there."""
    out = select_pairs(pairs)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headed CSV back with the declared schema."""
    return spark.read.schema(PAIR_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


# A monthly dump is gzipped tab-separated text without quotes, one line a row, in as
# many files as tasks wrote it. Inside text these stand for the characters that would
# break a line, and \N for a missing text.
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0"}
MISSING = "\\N"
TSV_OPTIONS = {**CSV_COMMON, "sep": "\t", "quote": "", "escape": "", "emptyValue": ""}


def _escaped(text: Column) -> Column:
    for char, code in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(code))
    return F.coalesce(text, F.lit(MISSING))


def _unescaped(text: Column) -> Column:
    def plain(part: Column) -> Column:
        for char, code in ESCAPES.items():
            part = F.replace(part, F.lit(code), F.lit(char))
        return part

    # Between doubled backslashes, every backslash begins a code.
    parts = F.transform(F.split(text, r"\\\\", -1), plain)
    # An empty field is empty text; Spark reads it as null.
    return F.when(text.isNull(), F.lit("")).when(text != F.lit(MISSING), F.array_join(parts, "\\"))


def _dumps(spark: SparkSession, path: str) -> DataFrame | None:
    """Which run each month is read from, a row for every run."""
    try:
        return spark.read.schema("month string, run bigint").parquet(f"{path}/current")
    except AnalysisException:  # no dump is written yet
        return None


def _newest_run(spark: SparkSession, path: str, month: str) -> int | None:
    dumps = _dumps(spark, path)
    return None if dumps is None else dumps.where(F.col("month") == month).agg(F.max("run")).first()[0]


def write_monthly_dump(rows: DataFrame, path: str, month: str) -> None:
    """Write a month's dump as headed tab-separated text in place of an earlier one.

    Readers move to it when it is complete.
    """
    spark = rows.sparkSession
    run = (_newest_run(spark, path, month) or 0) + 1
    fields = [_escaped(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name) for f in DUMP_SCHEMA]
    rows.select(*fields).write.mode("overwrite").options(**TSV_OPTIONS, compression="gzip").csv(f"{path}/{month}/run-{run}")
    spark.createDataFrame([(month, run)], "month string, run bigint").coalesce(1).write.mode("append").parquet(f"{path}/current")


def read_monthly_dump(spark: SparkSession, path: str, month: str) -> DataFrame:
    """A month's newest dump; no rows if there is none."""
    run = _newest_run(spark, path, month)
    if run is None:
        return spark.createDataFrame([], DUMP_SCHEMA)
    rows = spark.read.schema(DUMP_SCHEMA).options(**TSV_OPTIONS).csv(f"{path}/{month}/run-{run}")
    return rows.select(*[_unescaped(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name) for f in DUMP_SCHEMA])
