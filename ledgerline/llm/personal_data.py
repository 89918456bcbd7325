"""Personal data in texts: fixed patterns, and identifiers found by bootstrapping from their contexts.

E-mail addresses, IP addresses, card and phone numbers have fixed forms.  Other identifiers (keys, passwords, tokens) are
learned from the corpus itself.  Candidates are runs that mix letters and digits; the unmistakable ones are seeds.

1. Each candidate has lexical patterns: the one or two pieces of text before it, and the letters it starts with.
2. A pattern is trusted by the share of its candidates that are known, an identifier by the trust in its patterns.
3. Identifiers with enough trust become known, and the next round scores the patterns again.

Everything is a DataFrame expression.  Texts are read once; the graph of patterns and candidates holds no texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.llm.text_columns import free_name, refuse_clash
from ledgerline.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IDENTIFIER = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
LEAST_LENGTH = 12
ROUNDS = 3
LEAST_TRUST = 0.7
#: A pattern needs this many different known identifiers.
LEAST_KNOWN = 3


def _luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut at its matches: structs of ``gap`` and the ``match`` after it (NULL at the end)."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))


def _located(pieces: Column, wanted) -> Column:
    """Structs of ``start``, ``end`` (exclusive, in characters), ``match`` and the 40 characters ``before`` each wanted match."""
    empty = F.expr("struct(0 AS place, cast(array() AS array<struct<start: int, end: int, match: string, before: string>>) AS found)")

    def add(done: Column, piece: Column) -> Column:
        start = done["place"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        new = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match"), F.right(piece["gap"], F.lit(40)).alias("before"))
        keep = piece["match"].isNotNull() & wanted(piece["match"])
        return F.struct(end.alias("place"), F.when(keep, F.array_append(done["found"], new)).otherwise(done["found"]).alias("found"))
    return F.aggregate(pieces, empty, add)["found"]


def _is_candidate(match: Column) -> Column:
    return (F.length(match) >= LEAST_LENGTH) & match.rlike("[A-Za-z]")


def _is_seed(match: Column) -> Column:
    """At least 16 letters and digits that alternate often."""
    return (F.length(match) >= 16) & match.rlike(r"^[A-Za-z]*(?:[0-9]+[A-Za-z]+){3}")


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("length"))


def find_patterns(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by ``text_key``, the places of each base kind and the candidates for identifiers."""
    content = F.coalesce(F.col(text), F.lit(""))
    found = {kind: _located(_pieces(content, PATTERNS[kind]), lambda m, kind=kind: _valid(kind, m)) for kind in KINDS}
    found["candidates"] = _located(_pieces(content, IDENTIFIER), _is_candidate)
    return documents.select(*[c for c in documents.columns if c != text], _text_key(content).alias("text_key"), *(v.alias(k) for k, v in found.items()))


def known_identifiers(found: DataFrame) -> DataFrame:
    """The column ``match`` of all identifiers that the seeds lead to, over the ``candidates`` of a corpus."""
    candidate = found.select(F.explode("candidates").alias("c")).select("c.match", "c.before")
    patterns = F.array(F.concat(F.lit("one:"), F.regexp_extract("before", r"(\S+\s*)$", 1)),
                       F.concat(F.lit("two:"), F.regexp_extract("before", r"(\S+\s+\S+\s*)$", 1)),
                       F.concat(F.lit("start:"), F.regexp_extract("match", r"^([A-Za-z]{4})", 1)))
    graph = (candidate.select("match", F.explode(patterns).alias("pattern")).filter(~F.col("pattern").endswith(":"))
             .distinct().checkpoint())
    known = candidate.filter(_is_seed(F.col("match"))).select("match").distinct().checkpoint()
    for _ in range(ROUNDS):
        marked = graph.join(known.withColumn("known", F.lit(1)), "match", "left")
        trusted = (marked.groupBy("pattern").agg(F.count("known").alias("known"), F.count("*").alias("all"))
                   .filter(F.col("known") >= LEAST_KNOWN)
                   .select("pattern", (F.col("known") / (F.col("all") + 1)).alias("trust")))
        doubt = F.exp(F.sum(F.log(1.0001 - F.col("trust"))))
        found_now = graph.join(trusted, "pattern").groupBy("match").agg(doubt.alias("doubt")).filter(F.col("doubt") <= 1 - LEAST_TRUST)
        known = known.union(found_now.select("match")).distinct().checkpoint()
    return known


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by arrays ``email``, ``ip``, ``card``, ``phone`` and ``secret`` of ``start`` and ``end`` (exclusive).

    Places count characters from 0.  A NULL text counts as empty, repeated rows are judged alike and an
    empty table gives no rows.  Columns named like a new one must be renamed first.
    """
    refuse_clash(documents, (*KINDS, "secret", "candidates", "text_key"))
    ensure_checkpoint_dir(documents.sparkSession)
    found = find_patterns(documents, text).checkpoint()
    places = (found.select("text_key", F.explode("candidates").alias("c")).distinct()
              .join(known_identifiers(found), F.col("c.match") == F.col("match"))
              .groupBy("text_key").agg(F.sort_array(F.collect_set(F.struct("c.start", "c.end"))).alias("secret")))
    bare = [F.transform(kind, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))).alias(kind) for kind in KINDS]
    kept = [c for c in found.columns if c not in (*KINDS, "candidates", "text_key")]
    return (found.drop("candidates").join(places, "text_key", "left")
            .select(*kept, *bare, F.coalesce("secret", F.expr("cast(array() AS array<struct<start: int, end: int>>)")).alias("secret")))


def _listed(kind: str) -> Column:
    return F.transform(kind, lambda x: F.concat_ws(":", F.lit(kind), x["start"].cast("string"), x["end"].cast("string")))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where personal data stands in every document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    base = F.concat(*(_listed(kind) for kind in KINDS))
    return (find_personal_data(documents)
            .select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
                    F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(F.concat(base, _listed("secret")), ",").alias("spans"),
                    F.size("secret").cast("long").alias("n_secret"), sum(F.size(kind) for kind in (*KINDS, "secret")).cast("long").alias("n_all")))


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data by its kind in angle brackets; columns and all other text stay as they are."""
    ensure_checkpoint_dir(documents.sparkSession)
    key = _text_key(F.coalesce(F.col(text), F.lit("")))
    place, hidden_words = free_name("_key", documents), free_name("_secrets", documents)
    found = documents.select(key.alias(place), _located(_pieces(F.coalesce(F.col(text), F.lit("")), IDENTIFIER), _is_candidate).alias("candidates")).checkpoint()
    secrets = (found.select(place, F.explode("candidates.match").alias("match")).distinct().join(known_identifiers(found), "match")
               .groupBy(place).agg(F.collect_set("match").alias(hidden_words)))
    result = documents.withColumn(place, key).join(secrets, place, "left")

    def replaced(pattern: str, kind: str, wanted) -> Column:
        def part(piece: Column) -> Column:
            return F.concat(piece["gap"], F.when(piece["match"].isNull(), "").when(wanted(piece["match"]), f"<{kind.upper()}>").otherwise(piece["match"]))
        return F.array_join(F.transform(_pieces(F.col(text), pattern), part), "")

    hidden = replaced(IDENTIFIER, "secret", lambda m: F.array_contains(hidden_words, m))
    result = result.withColumn(text, F.when(F.col(hidden_words).isNotNull(), hidden).otherwise(F.col(text)))
    for kind in KINDS:
        result = result.withColumn(text, replaced(PATTERNS[kind], kind, lambda m, kind=kind: _valid(kind, m)))
    return result.select(documents.columns)
