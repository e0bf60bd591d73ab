"""The aircraft registry: master, model and engine reference files.

Each file is loaded by position into a typed table; lines with a value that
does not convert go to a quarantine with their line number. Column names
follow the files' own headers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.operators.joins import integer_key
from airlake.sources.csv_lines import (
    Field,
    check_positional,
    load_positional,
    loaded_rows,
    profile_positional,
    rejected_lines,
)
from airlake.sources.stage import read_text_lines

S, I, D = "string", "integer", "date"

# Master file columns, in file order, with the kind each field converts to.
MASTER_FIELDS = [
    Field(name, kind)
    for name, kind in [
        ("n_number", S), ("serial_number", S), ("mfr_mdl_code", S), ("eng_mfr_mdl", I),
        ("year_mfr", S), ("type_registrant", I), ("name", S), ("street", S), ("street2", S),
        ("city", S), ("state", S), ("zip_code", S), ("region", S), ("county", I), ("country", S),
        ("last_action_date", D), ("cert_issue_date", D), ("certification", S), ("aircraft_type", S),
        ("engine_type", I), ("status_code", S), ("mode_s_code", I), ("fract_owner", S),
        ("air_worth_date", D), ("other_names_1", S), ("other_names_2", S), ("other_names_3", S),
        ("other_names_4", S), ("other_names_5", S), ("expiration_date", D), ("unique_id", I),
        ("kit_mfr", S), ("kit_model", S), ("mode_s_hex_code", S),
    ]
]

# Aircraft model reference columns, in file order.
MODEL_FIELDS = [
    Field(name, kind)
    for name, kind in [
        ("code", S), ("mfr", S), ("model", S), ("type_acft", S), ("type_eng", S), ("ac_cat", S),
        ("build_cert_ind", I), ("no_eng", I), ("no_seats", I), ("ac_weight", S), ("speed", S),
        ("tc_data_sheet", S), ("tc_data_holder", S),
    ]
]

# Engine reference columns, in file order; the code stays a string.
ENGINE_FIELDS = [
    Field(name, kind)
    for name, kind in [("code", S), ("mfr", S), ("model", S), ("type", I), ("horsepower", I), ("thrust", I)]
]

REGISTRY_FILES = {"master": MASTER_FIELDS, "models": MODEL_FIELDS, "engines": ENGINE_FIELDS}


def load_registry_file(lines: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """``(loaded, rejected)`` for one registry file given as ``line_no, line``."""
    return load_positional(lines, REGISTRY_FILES[kind], header_lines=1)


def checked_registry_file(lines: DataFrame, kind: str) -> DataFrame:
    """One frame holding a registry file's typed rows and its rejected lines."""
    return check_positional(lines, REGISTRY_FILES[kind], header_lines=1)


def registry_rows(checked: DataFrame, kind: str) -> DataFrame:
    return loaded_rows(checked, REGISTRY_FILES[kind])


def registry_rejects(checked: DataFrame, kind: str) -> DataFrame:
    return rejected_with_file(rejected_lines(checked), kind)


def rejected_with_file(rejected: DataFrame, kind: str) -> DataFrame:
    return rejected.select(F.lit(kind).alias("file"), "line_no", "line")


def load_registry_files(spark: SparkSession, files: dict[str, str], root: str) -> dict[str, DataFrame]:
    """Replace the three registry tables below ``root`` from text files, compressed or not.

    ``files`` names each kind's file or folder. Returns the loaded rows by kind;
    rejected lines lie in the same tables.
    """
    out = {}
    for kind, location in files.items():
        lines = read_text_lines(spark, location).select("line_no", "line")
        checked_registry_file(lines, kind).write.mode("overwrite").parquet(f"{root}/{kind}")
        out[kind] = registry_rows(spark.read.parquet(f"{root}/{kind}"), kind)
    return out


def field_audit(lines: dict[str, DataFrame]) -> DataFrame:
    """Per registry file and column: fields that are missing, blank, unconvertible or padded with hidden white space.

    ``lines`` holds each file as delivered, as ``line_no, line``; repeated lines and lines that a load rejects count too.
    """
    frames = [
        profile_positional(lines[kind], fields).select(F.lit(kind).alias("file"), "*") for kind, fields in REGISTRY_FILES.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def unmatched_codes(master: DataFrame, models: DataFrame, engines: DataFrame) -> DataFrame:
    """Master records whose model code or engine number finds no reference entry.

    Anti joins against the distinct reference keys, so a code repeated in a
    reference table does not multiply master rows.
    """
    model_codes = models.select(F.col("code").alias("_code")).where("_code is not null").distinct()
    engine_codes = (
        engines.select(integer_key(F.col("code")).alias("_code")).where("_code is not null").distinct()
    )
    coded = master.where(F.col("mfr_mdl_code").isNotNull())
    engined = master.where(F.col("eng_mfr_mdl").isNotNull())

    def counts(kind: str, records: DataFrame, key: str, codes: DataFrame) -> DataFrame:
        # Joined to distinct codes, every record stays exactly one row.
        matched = records.join(codes, records[key] == codes["_code"], "left")
        return matched.agg(
            F.count(F.lit(1)).alias("records"), F.count_if(F.col("_code").isNull()).alias("unmatched")
        ).select(F.lit(kind).alias("kind"), "records", "unmatched")

    return counts("model", coded, "mfr_mdl_code", model_codes).unionByName(
        counts("engine", engined, "eng_mfr_mdl", engine_codes)
    )


def reused_hex_codes(master: DataFrame) -> DataFrame:
    """Hex codes held by more than one master record: ``mode_s_hex_code, records, owners``.

    Each such code multiplies the enriched rows of its observations.
    """
    coded = master.where(F.col("mode_s_hex_code").isNotNull())
    grouped = coded.groupBy("mode_s_hex_code").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("name").alias("owners")
    )
    return grouped.where(F.col("records") >= 2)
