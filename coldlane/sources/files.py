"""Import CSV and JSON files from a directory or from a table of file contents.

Both sources are first split into *records* with the columns `file_name`, `modified_at`, `kind`
and `record`. A record is one line (kind `csv` or `jsonl`) or a whole array (kind `json`). A hidden
file that Spark skips yields one record of kind `hidden`, and a file with an unsupported extension
yields one of kind `unknown`. Both of these kinds are rejected.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldlane.functions.conversions import CSV_QUOTING, schema_casts
from coldlane.functions.strict_json import is_array_of_objects
from coldlane.operators.rows import with_column_computed_once
from coldlane.schemas import READINGS, TEXT, schema
from coldlane.session import work_folder
from coldlane.sources.codec import decode_json
from coldlane.sources.paths import SharedPath
from coldlane.sources.tables import replace_table

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_KNOWN_SUFFIX = r"\.(csv|jsonl?)\z"

# Spark's CSV parser fails the whole job on a line with more fields than this.
MAX_CSV_FIELDS = 20_480
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])'


class ImportResult(NamedTuple):
    """Typed rows with their source file metadata, and the rejected records."""

    rows: DataFrame
    rejected: DataFrame


def _is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def split_records(files: DataFrame) -> DataFrame:
    """Split a DataFrame with one row per file, and its text in `content`, into records."""
    suffix = F.regexp_extract("file_name", _KNOWN_SUFFIX, 1)
    is_line_based = _is_kind("csv", "jsonl")
    records = F.when(is_line_based, F.split("content", r"\r?\n")).otherwise(
        F.array("content")
    )
    is_header = _is_kind("csv") & (F.col("line_no") == 0)
    return (
        files.withColumn("kind", F.when(suffix != "", suffix).otherwise("unknown"))
        .select("*", F.posexplode(records).alias("line_no", "record"))
        .where(~is_header & (_is_kind("json") | (F.col("record") != "")))
        .withColumn("record", F.when(~_is_kind("unknown"), F.col("record")))
        .drop("content", "line_no")
    )


def read_records(
    spark: SparkSession, path: str, json_is_lines: bool = False, subfolders: bool = True
) -> DataFrame:
    """Read records from a file or directory, detecting the format by file extension only.

    `subfolders` enables recursive lookup. Set `json_is_lines` for Spark's own exports, whose
    `.json` files contain one object per line. Large line-based files are split across tasks.
    """

    def build_reader(pattern: str) -> DataFrameReader:
        options = {"pathGlobFilter": pattern, "recursiveFileLookup": subfolders}
        return spark.read.schema(schema(record=TEXT)).options(**options)

    def add_metadata(df: DataFrame, kind: str) -> DataFrame:
        # Spark percent-encodes the file name but leaves "+" literal, so escape it before decoding.
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
        return df.select(
            file_name.alias("file_name"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.lit(kind).alias("kind"),
            "record",
        )

    # With quoting disabled and a Unicode noncharacter as separator, this only drops the headers.
    csv_lines = build_reader("*.csv").csv(path, header=True, sep="\ufffe", quote="")
    json_lines = build_reader("*.{json,jsonl}" if json_is_lines else "*.jsonl").text(
        path
    )
    lines = add_metadata(csv_lines, "csv").union(add_metadata(json_lines, "jsonl"))
    records = lines.where(F.col("record") != "")
    if not json_is_lines:
        records = records.union(
            add_metadata(build_reader("*.json").text(path, wholetext=True), "json")
        )
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", subfolders)
        .load(path)
    )
    all_files = add_metadata(
        listing.withColumn("record", F.lit(None).cast(TEXT)), "unknown"
    )
    records = records.union(all_files.where(~F.col("file_name").rlike(_KNOWN_SUFFIX)))
    if names := SharedPath(spark, path).find_hidden("*.{csv,json,jsonl}", subfolders):
        hidden = spark.createDataFrame(
            [(name, "hidden") for name in names], ["file_name", "kind"]
        )
        records = records.unionByName(hidden, allowMissingColumns=True)
    return records


def _reject_records(records: DataFrame, reason: str) -> DataFrame:
    return records.select("file_name", "record", F.lit(reason).alias("reason"))


def _reject_hidden_files(records: DataFrame, suffix: str) -> DataFrame:
    hidden = records.where(
        _is_kind("hidden") & F.col("file_name").rlike(rf"\.{suffix}\z")
    )
    return _reject_records(hidden, "name_starts_with_dot_or_underscore")


def import_csv(
    records: DataFrame, columns: StructType = READINGS, sender_zone: str = "UTC"
) -> ImportResult:
    """Parse the `.csv` records and cast their fields to the `columns` schema by position.

    A record with too few or too many fields is rejected. A field that is empty or cannot be cast
    becomes null. Whitespace in strings is preserved.
    """
    ddl = ", ".join(f"`{name}` string" for name in (*columns.names, "malformed"))
    fields = F.from_csv(
        "record", ddl, {**CSV_QUOTING, "columnNameOfCorruptRecord": "malformed"}
    )
    separator_count = F.regexp_count(
        F.regexp_replace("record", _QUOTED_FIELD, ""), F.lit(",")
    )
    is_parsable = (F.octet_length("record") < MAX_CSV_FIELDS) | (
        separator_count < len(columns)
    )
    lines = records.where(_is_kind("csv"))
    parsed = with_column_computed_once(lines, "fields", F.when(is_parsable, fields))
    is_valid = F.isnotnull("fields") & F.isnull("fields.malformed")
    valid_df = (
        parsed.where(is_valid)
        .select("*", "fields.*")
        .drop("kind", "record", "fields", "malformed")
        .withColumns(schema_casts(columns, sender_zone))
    )
    bad_lines = _reject_records(parsed.where(~is_valid), "wrong_field_count")
    return ImportResult(valid_df, bad_lines.union(_reject_hidden_files(records, "csv")))


def import_json(records: DataFrame, sender_zone: str = "UTC") -> ImportResult:
    """Decode the `.json` and `.jsonl` records with the same rules as Kafka messages.

    A malformed JSON array file is rejected entirely; in JSON Lines, only the malformed line is.
    """
    is_array_file = _is_kind("json")
    documents = records.where(_is_kind("json", "jsonl")).withColumn(
        "record", F.ltrim("record", F.lit(BYTE_ORDER_MARK))
    )
    is_parsable = ~is_array_file | is_array_of_objects(F.col("record"))
    objects = F.when(is_array_file, F.from_json("record", "array<string>")).otherwise(
        F.array("record")
    )
    decoded = decode_json(
        documents.where(is_parsable).withColumn("record", F.explode(objects)),
        F.col("record"),
        sender_zone,
    )
    bad_files = _reject_records(
        documents.where(~is_parsable), "not_an_array_of_objects"
    )
    bad_lines = _reject_records(
        decoded.where(~is_array_file & ~F.col("accepted")), "not_an_object"
    )
    valid_df = decoded.where("accepted").drop("kind", "record", "accepted")
    return ImportResult(
        valid_df,
        bad_files.union(bad_lines).union(_reject_hidden_files(records, "jsonl?")),
    )


def import_readings(records: DataFrame, sender_zone: str = "UTC") -> ImportResult:
    """Import readings from CSV, JSON and JSON Lines logger exports, rejecting any other file."""
    csv = import_csv(records, READINGS, sender_zone)
    json = import_json(records, sender_zone)
    unsupported_files = _reject_records(
        records.where(_is_kind("unknown")), "unknown_suffix"
    )
    rejected_df = csv.rejected.union(json.rejected).union(unsupported_files)
    return ImportResult(csv.rows.unionByName(json.rows), rejected_df)


def read_dimension(
    spark: SparkSession,
    path: str,
    columns: StructType,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read a dimension table with the given schema from a CSV file or directory with headers.

    Rejected lines overwrite the table at `quarantine_path`, which defaults to the shared work
    directory. If there are any, a warning logs their count and location.
    """
    valid_df, rejected_df = import_csv(
        read_records(spark, path, subfolders=False), columns
    )
    quarantine_path = quarantine_path or work_folder(spark)
    if count := replace_table(rejected_df, quarantine_path).count():
        log.warning(
            "%d lines of %s could not be read; see %s", count, path, quarantine_path
        )
    return valid_df.select(*columns.names)
