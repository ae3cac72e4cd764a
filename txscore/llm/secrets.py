"""Secret scans over every version of a text, each distinct content once.

Texts are addressed by the SHA-256 of their content. A ledger table holds what
each content gave under each version of the rules; a scan reads only contents
that the ledger lacks for its rules, adds them, and joins the findings back to
all rows that hold the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.llm.common import lookup, small
from txscore.session import cut_lineage

# kind: pattern, the group whose length counts, the least length, flags
RULES = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.I | re.A),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, re.A),
    "hex": (r"[0-9a-f]+", 0, 24, re.A),
}
LEDGER_DDL = "blob string, rules string, spans array<struct<kind: string, start: bigint, end: bigint>>"
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def rules_version(rules: dict) -> str:
    """A name that changes with any rule."""
    return hashlib.sha256(repr(sorted((k, *map(str, v)) for k, v in rules.items())).encode()).hexdigest()[:16]


def find_spans(text: str, rules: dict[str, tuple[re.Pattern, int, int]]) -> list[dict]:
    """The matches of each rule, leftmost and not overlapping, that are long
    enough; by start, then in the order of the rules."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(rules.items()):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, m.end(), kind))
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def compiled(rules: dict) -> dict[str, tuple[re.Pattern, int, int]]:
    """The rules ready for use. A run of one set of characters that must be
    long is looked for at that length, which finds the same runs faster."""
    ready = {}
    for kind, (pattern, group, least, flags) in rules.items():
        if re.fullmatch(r"\[[^\]]+\]\+", pattern) and group == 0:
            pattern = f"{pattern[:-1]}{{{least},}}"
        ready[kind] = (re.compile(pattern, flags), group, least)
    return ready


def scan_secrets(versions: DataFrame, ledger: str, rules: dict = RULES) -> DataFrame:
    """``doc_id, spans`` for every row of ``versions(doc_id, text, ...)``.

    ``spans`` are ``kind, start, end`` in code points, the end exclusive.
    ``ledger`` is the folder of the ledger table, which is made if needed; the
    same folder on the next call spares all contents that it has.

    A null text counts as empty. Repeated rows each appear. An empty table
    gives an empty result.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    spark.createDataFrame([], LEDGER_DDL).write.mode("append").parquet(ledger)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = versions.select(F.col("doc_id"), text.alias("text")).withColumn("blob", F.sha2("text", 256))
    held = cut_lineage(texts.select("doc_id", "blob"))
    known = lambda: spark.read.schema(LEDGER_DDL).parquet(ledger).where(F.col("rules") == version)
    unseen = held.groupBy("blob").agg(F.min("doc_id").alias("at")).join(known().select("blob").distinct(), "blob", "left_anti")
    unseen = cut_lineage(unseen.withColumnRenamed("blob", "unseen"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = compiled(rules)
        for batch in batches:
            spans = [find_spans(t.as_py(), ready) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array([version] * len(spans)), pa.array(spans, SPANS)], ["blob", "rules", "spans"])

    # One row of those that hold a content stands for all.
    new = texts.join(small(unseen) or unseen, (F.col("blob") == F.col("unseen")) & F.col("doc_id").eqNullSafe(F.col("at")))
    new.select("blob", "text").mapInArrow(run, LEDGER_DDL).write.mode("append").parquet(ledger)
    findings = known().where(F.size("spans") > 0).groupBy("blob").agg(F.first("spans").alias("spans"))
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")
    return lookup(held, findings, "blob").select("doc_id", F.coalesce("spans", none).alias("spans"))
