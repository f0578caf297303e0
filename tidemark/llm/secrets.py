"""Find secrets in texts: known forms by pattern, and random-looking strings by character statistics.

Two Markov models over characters, one of random strings and one of ordinary
identifiers, are trained from labelled samples.  A string is taken as a secret if
the first model makes it likelier than the second by a clear margin per
character.  Training counts and scores are plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
SHORTEST_VALUE = 12
# Strings that the models judge.
OPAQUE = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z][A-Za-z0-9_-]{5,}"

# Printable ASCII characters, the states of the models.
FIRST, STATES = 33, 94
MARGIN = 0.5
# A character's own frequency counts as much as this many pairs.
BACK_OFF = 20
# The most that one pair says, so that a rare character such as a slash doesn't decide alone.
MOST = 3.0
SAMPLE_DOCUMENTS = 5_000

KINDS = ("assign", "access", "hex", "random")
SPAN = "array<struct<start: bigint, rank: int, end: bigint>>"


def _state(token: Column, i: Column | int) -> Column:
    return F.ascii(F.substring(token, i, 1)) - FIRST


def fit(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of neighbouring characters, from samples (token, is_random).

    The result has one value per pair, whatever the number of samples.  Rare
    pairs lean on how frequent their second character is.
    """
    step = F.explode(F.sequence(F.lit(1), F.length("token") - 1))
    pairs = samples.where("length(token) > 1").select("is_random", "token", step.alias("i"))
    counts = (
        pairs.select("is_random", _state(F.col("token"), F.col("i")).alias("a"), _state(F.col("token"), F.col("i") + 1).alias("b"))
        .where(F.col("a").between(0, STATES - 1) & F.col("b").between(0, STATES - 1))
        .groupBy("a", "b")
        .agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
    )
    pair = F.explode(F.sequence(F.lit(0), F.lit(STATES * STATES - 1)))
    every = samples.sparkSession.range(1).select(pair.alias("pair"))
    every = every.select((F.floor(F.col("pair") / STATES)).cast("int").alias("a"), (F.col("pair") % STATES).alias("b"))
    every = every.join(counts, ["a", "b"], "left").fillna(0)
    ratio = F.lit(0.0)
    for label, sign in (("random", 1), ("ordinary", -1)):
        after = F.sum(label).over(Window.partitionBy("b"))
        single = (after + 0.5) / (F.sum(label).over(Window.partitionBy(F.lit(0))) + 0.5 * STATES)
        chance = (F.col(label) + BACK_OFF * single) / (F.sum(label).over(Window.partitionBy("a")) + BACK_OFF)
        ratio = ratio + sign * F.log(chance)
    rows = every.select("a", "b", F.greatest(F.lit(-MOST), F.least(F.lit(MOST), ratio)).alias("ratio")).collect()
    return [r["ratio"] for r in sorted(rows)]


def labelled_samples(docs: DataFrame, most_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """token, is_random: training strings from at most ``most_documents`` documents.

    Random strings are values that the patterns find, and digests of the
    documents written in base 64.  Ordinary ones are the documents' identifiers.
    """
    digest = F.xxhash64("doc_id", "text")
    chosen = docs.select(digest.alias("digest")).distinct().orderBy("digest").limit(most_documents)
    texts = docs.select("text", digest.alias("digest")).join(F.broadcast(chosen), "digest").where("text IS NOT NULL")
    values = F.concat(F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(1)), F.regexp_extract_all("text", F.lit(HEX), F.lit(0)))
    values = F.filter(values, lambda v: F.length(v) >= SHORTEST_VALUE)
    digests = F.array(F.base64(F.unhex(F.sha2("text", 512))), F.base64(F.unhex(F.sha2(F.reverse("text"), 512))))
    random = texts.select(F.explode(F.concat(values, digests)).alias("token"), F.lit(True).alias("is_random"))
    ordinary = F.regexp_extract_all(F.regexp_replace("text", f"{ASSIGNED}|{HEX}", " "), F.lit(IDENTIFIER), F.lit(0))
    return random.union(texts.select(F.explode(ordinary), F.lit(False)))


def _margin(token: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio of the steps of ``token``."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(token) - 1),
        F.lit(0.0),
        lambda s, i: s + F.element_at(ratios, _state(token, i) * STATES + _state(token, i + 1) + 1),
    )
    return total / (F.length(token) - 1)


def _spans(text: Column, pattern: str, kind: str, keep=None, value_group: int = 0) -> Column:
    """Spans of the leftmost matches that do not overlap, without those that ``keep`` refuses.

    Splitting at the pattern gives the gaps between matches, so that lengths add up to positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else matches
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    rank = F.lit(KINDS.index(kind))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), rank.alias("rank"), end.alias("end")))
        good = part["match"].isNotNull() & (keep(part["value"]) if keep else F.lit(True))
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, add)["spans"]).otherwise(F.array().cast(SPAN))


def find_secrets(docs: DataFrame, ratios: list[float], keep: list[str]) -> DataFrame:
    """row struct, spans: where each text has secrets.

    ``row`` has the columns ``keep`` of ``docs``.  A span has the start, the end (exclusive),
    both in characters, and the rank of its kind in ``KINDS``; spans come in that order.
    'assign' is a value of 12 or more characters given to a name like password or token,
    'access' an access key id, 'hex' a run of 16 or more hexadecimal digits, and
    'random' a string that the models ``ratios`` judge random and no other span touches.
    A null or empty text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    model = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.concat(
            _spans(text, ASSIGNED, "assign", lambda v: F.length(v) >= SHORTEST_VALUE, 1),
            _spans(text, ACCESS, "access"),
            _spans(text, HEX, "hex"),
        ).alias("known"),
        _spans(text, OPAQUE, "random", lambda v: _margin(v, model) >= MARGIN).alias("random"),
    )
    alone = F.filter("random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return found.select("row", F.sort_array(F.concat("known", alone)).alias("spans"))


def _named(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def digests(found: DataFrame) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256, spans: a summary of :func:`find_secrets`.

    ``spans`` lists kind:start:end of every span.  ``base_sha256`` digests the
    same list without the random strings.
    """
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    known = F.filter("spans", lambda s: s["rank"] < KINDS.index("random"))
    return found.select(
        "row.doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])],
        F.sha2(_named(known), 256).alias("base_sha256"),
        _named(F.col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """The secrets in every document, as :func:`digests` lists them."""
    docs = read_table(spark, source, "documents")
    return digests(find_secrets(docs, fit(labelled_samples(docs)), ["doc_id"]))
