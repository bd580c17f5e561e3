"""Secret scanning with corpus-wide ownership.

Patterns find candidates; the hash of each candidate's value is then counted
over the whole corpus by the repositories and owners it occurs in. A value that
many owners carry is an example everybody copies; one that a single owner
carries looks like a live credential. Opaque strings without any keyword count
as secrets only when their ownership says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillcraft.llm.common import documents

# Per kind, in reporting order: the pattern and the group that holds the value.
# Where runs under the least length cannot hold a longer match, the pattern says
# the length itself; an assignment's value is measured after matching.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    "access": (r"AKIA[A-Z0-9]{14,}", 0),
    "hex": (r"[0-9a-f]{16,}", 0),
    "opaque": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}", 0),
}
BASE_KINDS = ("assign", "access", "hex")
LEAST_ASSIGNED = 12
# Patterns of secrets to take out are sent to every executor up to this size in all.
BROADCAST_BYTES = 64 << 20


def _pieces(kind: str) -> Column:
    """The matches of one kind and the text before each."""
    pattern, _ = KINDS[kind]
    return F.struct(F.lit(kind).alias("kind"),
                    F.arrays_zip(F.split("text", pattern, -1).alias("before"),
                                 F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match")).alias("found"))


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every match in ``docs`` (``doc_id``, ``version``, ``text``, ``repository``, ``owner``).

    ``start`` and ``end`` are code points, ``end`` exclusive. Equal rows are
    read once.
    """
    assign = KINDS["assign"][0].removeprefix("(?i)")
    some = docs.where(F.col("text").rlike("|".join([f"(?i:{assign})", *(KINDS[k][0] for k in list(KINDS)[1:])])))
    by_kind = some.select("doc_id", "version", "repository", "owner",
                          F.inline(F.array(*[_pieces(k) for k in KINDS])))
    rows = (by_kind.select("doc_id", "version", "repository", "owner", "kind",
                           F.posexplode("found").alias("nth", "at"))
            .where("at.match is not null")
            .dropDuplicates(["doc_id", "version", "kind", "nth"]))
    so_far = Window.partitionBy("doc_id", "version", "kind").orderBy("nth")
    length = F.length("at.match")
    end = F.sum(F.length("at.before") + length).over(so_far)
    value = F.when(F.col("kind") == "assign", F.regexp_extract("at.match", *KINDS["assign"])).otherwise(F.col("at.match"))
    return (rows.select("doc_id", "version", "repository", "owner", "kind",
                        (end - length).alias("start"), end.alias("end"), value.alias("value"))
            .where((F.col("kind") != "assign") | (F.length("value") >= LEAST_ASSIGNED)))


def ownership(candidates: DataFrame) -> DataFrame:
    """How many repositories and owners carry each value, by the value's hash."""
    places = candidates.select(F.sha2("value", 256).alias("value_hash"), "repository", "owner").distinct()
    return places.groupBy("value_hash").agg(F.count_distinct("repository").alias("repositories"),
                                            F.count_distinct("owner").alias("owners"))


def scan_secrets(docs: DataFrame, example_owners: int = 3) -> DataFrame:
    """Secrets in ``docs``, one row per span, with what ownership says of each.

    ``verdict`` is ``live`` for a value of one owner, ``example`` from
    ``example_owners`` owners on, else ``shared``. Opaque strings are returned
    only if live. A null repository or owner counts as one that is not known.
    """
    known = docs.withColumns({"repository": F.coalesce("repository", F.lit("")),
                              "owner": F.coalesce("owner", F.lit(""))})
    candidates = find_candidates(known).withColumn("value_hash", F.sha2("value", 256))
    verdict = (F.when(F.col("owners") == 1, "live")
               .when(F.col("owners") >= example_owners, "example").otherwise("shared"))
    return (candidates.join(ownership(candidates), "value_hash").withColumn("verdict", verdict)
            .where(F.col("kind").isin(*BASE_KINDS) | (F.col("verdict") == "live")))


def with_places(docs: DataFrame) -> DataFrame:
    """Documents as the scan reads them: a source is an owner, its texts of one
    language are a repository. ``version`` tells rows of one id apart."""
    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text",
                       F.concat_ws("/", "source", "lang").alias("repository"), F.col("source").alias("owner"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secret spans of every document, as counts and as one digest per document."""
    docs = with_places(documents(spark, root))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end", "verdict")))
    listed = lambda rows: F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda field, value: F.size(F.filter("found", lambda s: s[field] == value)).cast("long")
    found = scan_secrets(docs).groupBy("doc_id", "version").agg(spans.alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    per_doc = found.select(
        "doc_id", "version", *[count("kind", k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        count("verdict", "live").alias("n_live"),
        count("verdict", "example").alias("n_example"))
    zero = {c: 0 for c in ("n_assign", "n_access", "n_hex", "n_live", "n_example")}
    return (docs.select("doc_id", "version").join(per_doc, ["doc_id", "version"], "left")
            .drop("version").fillna(zero)
            .withColumns({"base_sha256": F.coalesce("base_sha256", F.sha2(F.lit(""), 256)),
                          "spans": F.coalesce("spans", F.lit(""))}))


def redact_live_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every live-looking value replaced by ``mark``; ``n_chars`` follows.

    Texts are told apart by their hash, so rows with a null or repeated
    ``doc_id`` are cleaned too.
    """
    placed = with_places(docs)
    live = (scan_secrets(placed).where("verdict = 'live'")
            .groupBy("version").agg(F.collect_set(F.concat(F.lit(r"\Q"), "value", F.lit(r"\E"))).alias("values"))
            .select("version", F.array_join(F.reverse(F.array_sort("values")), "|").alias("secret_pattern"))).persist()
    size = live.agg(F.sum(F.octet_length("secret_pattern") + 50)).first()[0] or 0
    joined = (docs.withColumn("version", F.xxhash64("text"))
              .join(F.broadcast(live) if size <= BROADCAST_BYTES else live, "version", "left"))
    text = F.when(F.col("secret_pattern").isNull(), F.col("text")).otherwise(
        F.regexp_replace("text", F.col("secret_pattern"), F.lit(mark)))
    changed = joined.withColumn("text", text)
    return changed.withColumn("n_chars", F.when(F.col("secret_pattern").isNull(), F.col("n_chars"))
                              .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)
