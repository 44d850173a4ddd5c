"""JSON import settings that locate statement files and map them to accounts.

::

    {
      "input": "statements",
      "output": "ledger",
      "files": [
        {"path": "banking/Joint", "institution": "bank_b", "holder_id": 1, "account_id": 10},
        {"path": "Gold_Card", "institution": "card", "holder_id": 1, "account_id": 11,
         "kind": "credit"}
      ]
    }

``input`` and ``output`` may be relative to the settings file. Each ``path`` is relative to ``input``
and matches a file, a folder, or a file name prefix followed by ``_``, ``-``, ``.`` or a space. The
longest match takes precedence. ``kind`` is needed only outside the ``credit`` and ``banking``
folders. ``pull_id`` and ``pulled_at`` are optional and default to values derived from the file.
"""

import json
import posixpath
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import empty_to_null
from ledgerloom.sources import filesystem
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.statement_folders import (
    empty_statement_files,
    infer_kind_from_folder,
    read_statement_folder,
)
from ledgerloom.statements.institutions import BANKING_FOLDER, CREDIT_FOLDER

_RULE_SCHEMA = (
    "path string, institution string, holder_id bigint, account_id bigint, kind string,"
    " pull_id bigint, pulled_at string"
)
_REQUIRED_FIELDS = ("path", "institution", "holder_id", "account_id")


class ImportSettings(NamedTuple):
    """Input and output folders and file-to-account mapping rules for an import."""

    input: str
    output: str | None
    files: list[dict]


def read_settings(spark: SparkSession, path: str) -> ImportSettings:
    """Read and validate a settings file."""
    config = json.loads(filesystem.read_text(spark, path))
    rules = config["files"]
    for rule in rules:
        if missing_fields := [
            name for name in _REQUIRED_FIELDS if rule.get(name) is None
        ]:
            raise ValueError(
                f"the rule {rule} in {path} lacks {', '.join(missing_fields)}"
            )
        if rule.get("kind") not in (None, CREDIT_FOLDER, BANKING_FOLDER):
            raise ValueError(f"the rule {rule} in {path} has an unknown kind")
        rule["path"] = rule["path"].strip("/")
    if duplicate_paths := [
        name for name, n in Counter(r["path"] for r in rules).items() if n > 1
    ]:
        raise ValueError(f"{path} has several rules for {', '.join(duplicate_paths)}")

    def resolve_folder(folder: str | None) -> str | None:
        is_relative = folder and ":/" not in folder
        return (
            posixpath.join(posixpath.dirname(path), folder) if is_relative else folder
        )

    return ImportSettings(
        resolve_folder(config["input"]), resolve_folder(config.get("output")), rules
    )


def map_files_to_accounts(spark: SparkSession, settings: ImportSettings) -> DataFrame:
    """Return each input CSV file with its account details and ``kind``, null if no rule matches."""
    statement_files = read_statement_folder(spark, settings.input)
    files = stage(
        statement_files.unionByName(empty_statement_files(spark, settings.input))
    )
    root = filesystem.absolute_path(spark, settings.input)
    path = F.url_decode(
        F.replace(F.parse_url("file", F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )
    relative_path = F.substr(path, F.lit(len(root.rstrip("/")) + 2))
    path_tokens = files.select(
        "file", F.split(relative_path, "(?=[/_. -])").alias("pieces")
    ).distinct()
    prefix_lengths = path_tokens.withColumn(
        "length", F.explode(F.sequence(F.lit(0), F.size("pieces")))
    )
    prefixes = prefix_lengths.withColumn(
        "path", F.array_join(F.slice("pieces", 1, "length"), "")
    )

    rules = spark.createDataFrame(settings.files, _RULE_SCHEMA)
    matches = prefixes.join(rules.select("path", F.struct("*").alias("rule")), "path")
    longest_matches = matches.groupBy("file").agg(
        F.max_by("rule", "length").alias("rule")
    )
    kind_candidates = (
        "rule.kind",
        empty_to_null(infer_kind_from_folder(F.col("file"))),
        F.lit(BANKING_FOLDER),
    )
    return files.join(longest_matches, "file", "left").select(
        F.coalesce("rule.pull_id", "pull_id").alias("pull_id"),
        "rule.account_id",
        "rule.holder_id",
        "rule.institution",
        F.when(F.col("rule").isNotNull(), F.coalesce(*kind_candidates)).alias("kind"),
        F.coalesce(F.col("rule.pulled_at").cast("timestamp"), "pulled_at").alias(
            "pulled_at"
        ),
        "csv_text",
        "file",
    )
