"""Secrets in texts, found once per content and rule version.

Every version of every path is addressed by the SHA-256 of its content.  A
ledger records which contents were scanned under which version of which rule,
with the findings.  A scan reads only pairs that the ledger lacks, so unchanged
files, copies and reverts cost nothing, and a new or changed rule looks at old
contents again.  Findings are joined back to all paths that hold the content.

Everything runs as Spark SQL expressions.  Positions count characters: cutting a
text at its matches gives the gaps between them, and the running sum of gap and
match lengths is where each match starts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.fs import exists, materialize, new_run_folder
from strata.llm.spans import listed
from strata.plans.inputs import table


@dataclass(frozen=True)
class Rule:
    """What a secret looks like.  Raise ``version`` whenever anything else changes.

    ``pattern`` (Java syntax) is matched leftmost first, without overlaps; a
    match counts if its ``group`` has ``least`` characters or more.  ``hint``
    matches in every text that has a match, and is cheaper to look for.
    """

    kind: str
    version: int
    pattern: str
    hint: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule(
        "assign", 1,
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
        group=2, least=12,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]", least=18),
    # Shorter runs could never count, and a longer one is matched as a whole.
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{16,}+", r"[0-9a-f]{16}", least=16),
)
RULES = (
    *BASE_RULES,
    # All up to the END marker is the key, however its lines are broken, quoted or headed.  Of a key
    # cut off before that marker: header lines, base64, and line breaks, escaped ones too.
    Rule(
        "private_key", 2,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
        r"|(?:\s++|\\++[nrt/]|(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]++)*+)",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY",
    ),
    Rule("forge_token", 1, r"(?<![A-Za-z0-9])gh[pousr]_[A-Za-z0-9]++", r"gh[pousr]_[A-Za-z0-9]", least=36),
    Rule("web_token", 1, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++", r"eyJ[A-Za-z0-9_-]", least=40),
)
MARKER = "[REMOVED]"
_FINDINGS = "array<struct<rule:string,start:long,end:long>>"
_LEDGER_SCHEMA = f"blob string, rules array<string>, findings {_FINDINGS}"


def _counts(rule: Rule, match: Column) -> Column:
    """Whether a match of the rule's pattern is long enough."""
    value = F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
    return F.length(value) >= rule.least


def _pieces(text: Column, rule: Rule) -> Column:
    """The text cut at the rule's matches: each gap with the match after it, null after the last."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    return F.zip_with(F.split(text, rule.pattern), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))


def _found(text: Column, rule: Rule) -> Column:
    """The rule's findings in a text."""

    def step(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        one = F.struct(F.lit(rule.key).alias("rule"), start.alias("start"), end.alias("end"))
        found = F.when(_counts(rule, piece["match"]), F.concat(so_far["found"], F.array(one)))
        return F.struct(end.alias("at"), F.coalesce(found, so_far["found"]).alias("found"))

    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_FINDINGS).alias("found"))
    return F.aggregate(_pieces(text, rule), nothing, step, lambda x: x["found"])


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every version of every path; scans what the ledger lacks and adds it.

    ``versions`` has ``path`` (any type) and ``text``.  Returned is one row
    (``path``, ``blob``, ``findings`` array<struct<kind, start, end>>) per input
    row, repeated rows included.  Findings are sorted by start, then by the order
    of ``rules``; an empty or null text has none.  ``ledger`` is a folder that
    the cluster shares; the first scan creates it.
    """
    spark = versions.sparkSession
    texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    contents, _ = materialize(texts.select("path", "blob"), "version-contents")
    own = contents.select("blob").distinct()  # of a long ledger, only these contents are looked at

    def entries() -> DataFrame:
        return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger).join(own, "blob", "left_semi")

    known = entries() if exists(spark, ledger) else spark.createDataFrame([], _LEDGER_SCHEMA)
    seen = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    wanted = F.array(*(F.lit(r.key) for r in rules))
    none = F.array().cast(_FINDINGS)
    due = lambda r: F.array_contains("rules", r.key) & F.col("text").rlike(r.hint)
    (
        texts.groupBy("blob").agg(F.first("text").alias("text"))
        .join(seen, "blob", "left")
        .withColumn("rules", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("rules") > 0)
        .select("blob", "rules", F.concat(*(F.when(due(r), _found(F.col("text"), r)).otherwise(none) for r in rules)).alias("findings"))
        .write.mode("append").parquet(ledger)
    )
    keys, kinds = [r.key for r in rules], F.array(*(F.lit(r.kind) for r in rules))
    found = (
        entries().select("blob", F.explode("findings").alias("f"))
        .where(F.col("f.rule").isin(keys))
        .withColumn("place", F.array_position(wanted, F.col("f.rule")).cast("int"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(F.struct("f.start", "place", "f.end"))).alias("findings"))
        .select("blob", F.transform("findings", lambda f: F.struct(F.element_at(kinds, f["place"]).alias("kind"), f["start"].alias("start"), f["end"].alias("end"))).alias("findings"))
    )
    empty = F.array().cast("array<struct<kind:string,start:long,end:long>>")
    return (
        contents.join(found, "blob", "left")
        .select("path", "blob", F.coalesce("findings", empty).alias("findings"))
    )


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, where: Column | None = None) -> DataFrame:
    """``docs`` with a marker in place of every secret in ``text``, in all rows or those that ``where`` picks.

    Null and empty texts stay as they are, and so does every repeated row.  Private keys go first: a
    marker inside one, where another rule matches too, could end its match.
    """
    where = F.lit(True) if where is None else where
    for rule in sorted(rules, key=lambda r: r.kind != "private_key"):
        docs = docs.withColumn("text", F.when(where & F.col("text").rlike(rule.hint), _marked(rule)).otherwise(F.col("text")))
    return docs


def _marked(rule: Rule) -> Column:
    def part(piece: Column) -> Column:
        match = F.coalesce(piece["match"], F.lit(""))
        return F.concat(piece["gap"], F.when(_counts(rule, match), MARKER).otherwise(match))

    return F.array_join(F.transform(_pieces(F.col("text"), rule), part), "")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many secrets of the base kinds it holds, and where all are.

    Starts a new ledger in the shared folder, so that every content is scanned.
    """
    docs = table(spark, source_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan(docs, new_run_folder(spark, "secrets-ledger"))
    base = [r.kind for r in BASE_RULES]
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("path").alias("doc_id"),
        *(count(k) for k in base),
        F.sha2(listed(F.filter("findings", lambda f: f["kind"].isin(base))), 256).alias("base_sha256"),
        listed("findings").alias("spans"),
    )
