"""Find credentials in texts, scanning every distinct text once per rule version.

A ledger table records which blobs (texts named by the SHA-256 of their bytes)
were scanned under which version of the rules, and where findings are. A run
scans only blobs the ledger lacks, appends them, and joins the findings back to
every row that holds the blob. The ledger stores places, never the secrets.

Nulls and repeats: a null text is the empty blob, which has no findings.
Repeated rows share one blob and get equal findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.llm.spans import SpanRule, count_kind, find_spans, of_kinds, span_list
from songlytics.llm.tables import corpus_table
from songlytics.session import materialize, new_work_dir, path_exists

RULE_VERSION = 2
MASK = "[REMOVED]"

_NAMED_VALUE = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""

# A private key reaches to its END line. Where that is missing, it is the header fields and the lines of
# base64 that follow, of which the last may be short. Line breaks may be written as \n.
_BREAK = r"(?:\s|\\[nr])++"
_TO_END_LINE = r"[^-]*+(?:-(?!----(?:BEGIN|END)\x20)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
_KEY_LINES = (rf"(?:{_BREAK}[A-Za-z-]++:\x20[^\r\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/]{{16,}}+={{0,2}}+)++"
              rf"(?:{_BREAK}[A-Za-z0-9+/]++(?:={{1,2}}+|(?=[\"'\\\r\n]|$)))?+")

RULES = [
    SpanRule("assign", _NAMED_VALUE + "[A-Za-z0-9+/_.=-]++",
             lambda v: F.length(F.regexp_replace(v, "^" + _NAMED_VALUE, "")) >= 12),
    SpanRule("access", "AKIA[A-Z0-9]{14,}", needs="AKIA"),
    SpanRule("hex", "[0-9a-f]{16,}"),
    SpanRule("key_block", f"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_TO_END_LINE}|{_KEY_LINES})?+", needs="PRIVATE KEY"),
    SpanRule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", needs="eyJ"),
]
BASE_KINDS = ["assign", "access", "hex"]


def _by_start(spans: Column) -> Column:
    """Spans without their values, by start and then in the order of the rules."""
    place = F.create_map(*[F.lit(x) for i, r in enumerate(RULES) for x in (r.kind, i)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place[s["kind"]].alias("rule"),
                                                  s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def scan_secrets(spark: SparkSession, df: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """``df`` with ``secret_spans``; scans only blobs that the table at ``ledger`` lacks.

    A column of that name in ``df`` is replaced.
    """
    df = df.drop("secret_spans")
    body = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = df.select(F.sha2(body, 256).alias("blob"), body.alias("body"))
    if path_exists(spark, ledger):  # compare hashes first; only texts that are new are moved
        seen = spark.read.parquet(ledger).where(F.col("rule_version") == RULE_VERSION)
        unseen = materialize(spark, texts.select("blob").distinct().join(seen.select("blob"), "blob", "left_anti"))
        texts = texts.join(unseen, "blob", "left_semi")
    scanned = find_spans(texts.dropDuplicates(["blob"]), "body", RULES)
    (scanned.select("blob", F.lit(RULE_VERSION).alias("rule_version"), _by_start(F.col("spans")).alias("secret_spans"))
     .write.mode("append").parquet(ledger))
    # Two runs at once may both have scanned a blob; either entry will do.
    findings = (spark.read.parquet(ledger).where((F.col("rule_version") == RULE_VERSION) & (F.size("secret_spans") > 0))
                .select("blob", "secret_spans").dropDuplicates(["blob"]))
    joined = df.alias("docs").join(findings.alias("found"), F.sha2(body, 256) == F.col("found.blob"), "left")
    nothing = F.array().cast(findings.schema["secret_spans"].dataType)
    return joined.select("docs.*", F.coalesce("found.secret_spans", nothing).alias("secret_spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span, given by start, replaced by a mask."""
    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        fresh = s["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], between, F.lit(MASK))).otherwise(state["out"]).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, begin, step, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def mask_secrets(spark: SparkSession, df: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """``df`` with every secret in its texts masked, its columns otherwise unchanged."""
    found = scan_secrets(spark, df.select(F.struct("*").alias("row")), ledger, f"row.{text_col}")
    text = F.col(f"row.{text_col}")
    clean = F.when(F.size("secret_spans") > 0, masked(text, F.col("secret_spans"))).otherwise(text)
    return found.select(F.col("row").withField(text_col, clean).alias("row")).select("row.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in every document, with a new ledger."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_secrets(spark, documents, new_work_dir(spark, "secret-ledger"))
    spans = F.col("secret_spans")
    return found.select(
        "doc_id", *[count_kind(spans, k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(span_list(of_kinds(spans, BASE_KINDS)), 256).alias("base_sha256"), span_list(spans).alias("spans"))
