r"""Personal data in texts, with DataFrame functions only: fixed formats, and formats learned from context.

Four kinds have fixed formats: e-mail addresses, IP addresses, payment cards and
phone numbers. These are the seeds from which contexts are learned:
  1. The two words before each seed form a pattern, if they stand before
     several different seeds. How many does not depend on the corpus, so what is
     found in a small one is found in a larger one too.
  2. All that follows these patterns anywhere in the corpus forms a graph of
     patterns and instances. A pattern scores the mean of its instances; seeds
     score 1, other words with many digits that of their best pattern. This is
     repeated a few times.
  3. Words with many digits after a pattern of high score are personal data too,
     of the kind that most of its seeds have.

The formats use possessive quantifiers and start only where a run of their
characters starts (\G is the end of the match before), so that texts of any
length take linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.documents import read
from ledgerlens.llm.skew import send_small
from ledgerlens.session import work_path

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = "[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "other": r"(?<!\S)[^\s0-9]*+[0-9]\S*+",
}
#: What a text must hold for its format to be tried.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9][ -]?[0-9]", "phone": r"\+[0-9]", "other": "[0-9]"}
LEAST_DIGITS = 5  # of a word that may be an identifier
MIN_SEEDS, MIN_SCORE, PASSES = 3, 0.5, 3
_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN = (f"aggregate(sequence(1, length({_DIGITS})), 0, (s, i) -> s + if(i % 2 = 1, "
         f"int(substr({_DIGITS}, -i, 1)), 2 * int(substr({_DIGITS}, -i, 1)) - "
         f"if(int(substr({_DIGITS}, -i, 1)) > 4, 9, 0))) % 10 = 0")
#: Conditions on a match, as SQL on its `value`.
CHECKS = {
    "email": "true",
    "ip": "forall(transform(split(value, '[.]'), p -> regexp_replace(p, '^0+(?=[0-9])', '')), "
          "p -> length(p) < 3 or (length(p) = 3 and p <= '255'))",
    "card": f"length({_DIGITS}) between 13 and 19 and {_LUHN}",
    "phone": f"length({_DIGITS}) between 9 and 15",
    "other": f"length({_DIGITS}) >= {LEAST_DIGITS}",
}
_SPAN = "struct<kind:string,start:int,end:int,value:string,context:string>"


def _spans(kind: str) -> Column:
    """All matches of a format that pass its check: places, value and the two words before.

    The text is split at the matches; adding up lengths gives their places.
    """
    pattern = FORMATS[kind].replace("\\", "\\\\")
    context = r"lower(regexp_extract(right(x.gap, 80), '(\\S+\\s+\\S+)\\s*$', 1))"
    steps = (f"aggregate(zip_with(split(text, '{pattern}', -1), regexp_extract_all(text, '{pattern}', 0), "
             f"(g, v) -> struct(g as gap, v as value)), "
             f"struct(0 as place, cast(array() as array<{_SPAN}>) as found), "
             f"(a, x) -> struct(a.place + length(x.gap) + coalesce(length(x.value), 0) as place, "
             f"if(x.value is null, a.found, concat(a.found, array(struct('{kind}' as kind, "
             f"a.place + length(x.gap) as start, a.place + length(x.gap) + length(x.value) as end, "
             f"x.value as value, {context} as context)))) as found)).found")
    check = CHECKS[kind].replace("value", "y.value")
    return F.when(F.col("text").rlike(HINTS[kind]), F.expr(f"filter({steps}, y -> {check})")).otherwise(
        F.expr(f"cast(array() as array<{_SPAN}>)"))


def _patterns(found: DataFrame, words: DataFrame) -> DataFrame:
    """Scored patterns: (context, kind, score) from the spans found and the texts (text)."""
    spans = found.select(F.explode("spans").alias("s")).select("s.*").where("context <> ''")
    seeds = spans.where("kind <> 'other'").groupBy("context", "kind").agg(F.countDistinct("value").alias("seeds"))
    seeds = seeds.groupBy("context").agg(F.sum("seeds").alias("seeds"), F.max_by("kind", F.struct("seeds", "kind")).alias("kind"))
    seeds = seeds.where(F.col("seeds") >= MIN_SEEDS).checkpoint()
    if seeds.isEmpty():
        return seeds.select("context", "kind", F.lit(0.0).alias("score"))
    # What follows each two words is counted by their hash before any join: one row for each context meets the seeds.
    tokens = words.select(F.split(F.lower("text"), r"\s+").alias("w"))
    after = tokens.select(F.explode(F.expr(
        "transform(slice(w, 1, greatest(size(w) - 2, 0)), (a, i) -> xxhash64(concat(a, ' ', w[i + 1])))")).alias("key"))
    followers = after.groupBy("key").agg(F.count("*").alias("followers")).join(
        send_small(seeds.select("context", F.xxhash64(F.regexp_replace("context", r"\s+", " ")).alias("key"))), "key").drop("key")
    pairs = spans.groupBy("context", "value").agg(F.max((F.col("kind") != "other").cast("double")).alias("seed"),
                                                  F.count("*").alias("n"))
    edges = pairs.join(followers, "context").checkpoint()
    scores = edges.select("value", F.col("seed").alias("score")).groupBy("value").agg(F.max("score").alias("score"))
    for _ in range(PASSES):
        rated = edges.join(scores, "value").groupBy("context").agg(
            (F.sum(F.col("score") * F.col("n")) / F.greatest(F.max("followers"), F.sum("n"))).alias("score")).checkpoint()
        scores = edges.join(rated, "context").groupBy("value").agg(
            F.max(F.greatest("seed", "score")).alias("score"))
    return rated.join(seeds, "context").select("context", "kind", "score")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every document with its spans: (doc_id, version, base, spans), in order of kind and start.

    `base` holds those of the fixed formats, `spans` these and the learned ones,
    as (kind, start, end) in characters, end exclusive. `version` is a hash of the
    text. Null and empty texts have none; repeated rows each get a row.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "personal")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    all_spans = F.concat(*(_spans(kind) for kind in FORMATS))
    texts.select("doc_id", F.xxhash64("text").alias("version"), all_spans.alias("spans")).write.parquet(path)
    found = spark.read.schema(f"doc_id long, version long, spans array<{_SPAN}>").parquet(path)
    good = _patterns(found, texts.select("text")).where(F.col("score") >= MIN_SCORE).select("context", F.col("kind").alias("learned"))
    base = F.filter("spans", lambda s: s["kind"] != "other")
    new = (found.select("version", F.explode("spans").alias("s")).where("s.kind = 'other'")
           .select("version", "s.*").join(good, "context")
           .groupBy("version").agg(F.collect_set(F.struct(F.col("learned").alias("kind"), "start", "end")).alias("new")))
    slim = F.transform(base, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    rows = found.select("doc_id", "version", slim.alias("base")).join(new, "version", "left")
    apart = "filter(coalesce(new, array()), n -> not exists(base, b -> b.start < n.end and n.start < b.end))"
    rank = "array_position(array('email', 'ip', 'card', 'phone'), {0}.kind)"
    ordered = (f"array_sort(concat(base, {apart}), (a, b) -> int(signum({rank.format('a')} - {rank.format('b')})) * 2 "
               "+ int(signum(a.start - b.start)))")
    return rows.select("doc_id", "version", "base", F.expr(ordered).alias("spans"))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(docs: DataFrame, found: DataFrame) -> DataFrame:
    """docs with each span in `text` replaced by its kind in angle brackets; all other columns stay.

    Spans that overlap become one, named after the first.
    """
    merged = ("aggregate(array_sort(spans, (a, b) -> int(signum(a.start - b.start)) * 2 + int(signum(b.end - a.end))), "
              "cast(array() as array<struct<kind:string,start:int,end:int>>), (m, s) -> "
              "if(size(m) > 0 and s.start < m[size(m) - 1].end, concat(slice(m, 1, size(m) - 1), array(struct("
              "m[size(m) - 1].kind as kind, m[size(m) - 1].start as start, greatest(m[size(m) - 1].end, s.end) as end))), "
              "concat(m, array(s))))")
    spans = found.where("size(spans) > 0").select(F.col("version").alias("_version"), F.expr(merged).alias("_spans"))
    spans = spans.dropDuplicates(["_version"])
    text = ("concat(array_join(transform(_spans, (s, i) -> concat(substr(text, if(i = 0, 0, _spans[i - 1].end) + 1, "
            "s.start - if(i = 0, 0, _spans[i - 1].end)), '<', s.kind, '>')), ''), substr(text, _spans[size(_spans) - 1].end + 1))")
    joined = docs.withColumn("_version", F.xxhash64(F.coalesce("text", F.lit("")))).join(spans, "_version", "left")
    new = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.expr(text))
    return joined.withColumn("text", new).select(*docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places of the fixed formats, and all spans."""
    found = find_personal_data(read(spark, data_dir, "documents"))
    counts = [F.expr(f"bigint(size(filter(base, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
