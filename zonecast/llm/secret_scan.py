"""Find secrets in texts, each distinct text and rule version once.

Texts are addressed by the digest of their content, so copies and unchanged versions are one
blob. A ledger notes which rules, in which version, have read each blob, and what each found;
what an earlier version of a rule found does not count any more.
A scan reads only blobs that some present rule has not seen, with those rules alone, adds its
rows to the ledger and joins all findings back to every row that holds the blob.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.config import run_folder, table_path
from zonecast.llm.columns import let
from zonecast.llm.components import stored
from zonecast.llm.spans import match_spans

_FINDINGS = "array<struct<start:int,kind:string,end:int>>"
_LEDGER = "blob binary, rules array<string>, found array<struct<start:int,kind:string,end:int,rule:string>>"


@dataclass(frozen=True)
class Rule:
    kind: str
    version: int
    pattern: str
    keep: Callable[[Column], Column] | None = None

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


_ASSIGN = (r"""(?=[apstAPST])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
           r"([A-Za-z0-9+/_.=-]+)")
RULES = (
    Rule("assign", 1, _ASSIGN, lambda match: F.length(F.regexp_extract(match, _ASSIGN, 1)) >= 12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
    Rule("provider", 1, r"(?=[gxsAe])(?:gh[oprsu]_|xox[abprs]-|sk_live_|AIza|eyJ)[A-Za-z0-9_.-]{20,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
)
BASE_KINDS = ("assign", "access", "hex")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(id, findings) for every row: (start, kind, end) of each secret, by start and rule order.

    ``ledger`` is a folder that scans add to; without one, a fresh ledger is used. ``id`` must be
    unique within ``docs``. Null texts are empty texts; texts without secrets have an empty
    list. Starts and ends count code points. Other columns are ignored.
    """
    spark = docs.sparkSession
    ledger = ledger or run_folder(spark, "secret-ledger")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    paths = stored(rows.select("id", F.unhex(F.sha2("text", 256)).alias("blob")), "paths")
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(ledger)
    read = spark.read.schema(_LEDGER).parquet(ledger)
    seen = read.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    every = F.array(*[F.lit(rule.key) for rule in rules])
    unseen = (paths.groupBy("blob").agg(F.min("id").alias("id")).join(seen, "blob", "left")
              .select("id", "blob", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
              .where(F.size("rules") > 0))
    empty = F.array().cast(_FINDINGS)
    by_rule = lambda rule: F.transform(
        F.when(F.array_contains("rules", rule.key), match_spans(F.col("text"), rule.pattern, rule.kind, rule.keep)).otherwise(empty),
        lambda f: F.struct(f["start"], f["kind"], f["end"], F.lit(rule.key).alias("rule")))
    (rows.join(unseen, "id").select("blob", "rules", F.concat(*map(by_rule, rules)).alias("found"))
     .write.mode("append").parquet(ledger))

    place = {rule.kind: k for k, rule in enumerate(rules)}
    current = F.transform(F.filter("found", lambda f: F.array_contains(every, f["rule"])),
                          lambda f: F.struct(f["start"], f["kind"], f["end"]))
    order = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
        F.array_position(kinds, a["kind"]) - F.array_position(kinds, b["kind"])).cast("int")
    kinds = F.array(*[F.lit(kind) for kind in place])
    # two scans at the same time may both have read a blob; equal findings, side by side once sorted, count once
    once = lambda sorted_: F.filter(sorted_, lambda f, k: (k == 0) | (f != F.get(sorted_, k - 1)))
    findings = (spark.read.schema(_LEDGER).parquet(ledger).select("blob", current.alias("findings")).where(F.size("findings") > 0)
                .groupBy("blob").agg(F.flatten(F.collect_set("findings")).alias("findings"))
                .select("blob", let(F.array_sort("findings", order), once).alias("findings")))
    return paths.join(findings, "blob", "left").select("id", F.coalesce("findings", empty).alias("findings"))


def as_text(findings: Column) -> Column:
    """kind:start:end of each finding, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, and the place of each."""
    found = scan_secrets(spark.read.parquet(table_path(data_dir, "documents")))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    base = F.filter("findings", lambda f: f["kind"].isin(*BASE_KINDS))
    return found.select(
        F.col("id").alias("doc_id"), *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("findings")).alias("spans"))
