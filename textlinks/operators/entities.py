"""Entity mentions: tokens, dictionary matches and per-document entity sets.

Matching is an exact equality join of tokens against the dictionary. The
dictionary is broadcast after its size is checked, so the token stream is
not shuffled: only distinct (document, entity) matches leave a task. Beyond
the broadcast limit, a Bloom filter keeps most other tokens from the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import broadcast_limit, likely_members, member_lookup, small_side
from ..functions.text import body_after_header, crawl_day, crawl_host, crawl_time, header_value, word_tokens
from .corpus import DEFAULT_FRAGMENT, text_key

MAX_WORDS = 3
# Bytes that a name takes up in a broadcast table, besides its text.
NAME_OVERHEAD = 32


def tokenize_records(pieces: DataFrame) -> DataFrame:
    """One row per token occurrence: segment, piece_no, position, token."""
    return pieces.select(
        "segment", "piece_no", F.posexplode(word_tokens(F.col("text"))).alias("position", "token")
    ).select("segment", "piece_no", F.col("position").cast("long"), "token")


# Keeps the rows of a table whose ``entity`` a dictionary has.
Lookup = Callable[[DataFrame], DataFrame]


def measured_names(dictionary: DataFrame) -> tuple[DataFrame, int, int]:
    """The distinct names of a dictionary, the bytes they take up when broadcast, and their number."""
    names = small_side(dictionary.select("entity").distinct())
    size, count = names.agg(F.sum(F.octet_length("entity") + NAME_OVERHEAD), F.count("*")).first()
    return names, size or 0, count


def dictionary_lookup(dictionary: DataFrame) -> Lookup:
    """:func:`in_dictionary` for the batches of a stream: the dictionary is prepared once for all.

    What a batch sends to the driver is as large as the names, or for a large
    dictionary as its Bloom filter.
    """
    names, size, count = measured_names(dictionary)
    if size > broadcast_limit(dictionary.sparkSession):
        return lambda terms: likely_members(terms, "entity", names, count).join(names.hint("merge"), "entity", "left_semi")
    return member_lookup(names, "entity", count)


def in_dictionary(terms: DataFrame, dictionary: DataFrame | Lookup) -> DataFrame:
    """The rows of ``terms`` whose ``entity`` the dictionary has.

    A small dictionary is broadcast. One beyond Spark's broadcast limit is first
    turned into a Bloom filter of bounded size, so that of all terms only
    likely matches are shuffled to the join. The dictionary may be one that
    :func:`dictionary_lookup` has prepared.
    """
    if not isinstance(dictionary, DataFrame):
        return dictionary(terms)
    names, size, count = measured_names(dictionary)
    if size > broadcast_limit(terms.sparkSession):
        terms = likely_members(terms, "entity", names, count)
    return terms.join(names, "entity", "left_semi")


def match_dictionary(pieces: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct (segment, piece_no, entity) where a token equals an entity."""
    tokens = pieces.select("segment", "piece_no", F.explode(word_tokens(F.col("text"))).alias("entity"))
    hits = in_dictionary(tokens, dictionary)
    return hits.select("segment", "piece_no", "entity").distinct()


def multiword_entity_mentions(pieces: DataFrame, dictionary: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """As :func:`match_dictionary`, also matching names of up to ``max_words`` words.

    Each token is looked up among the first words of names. Only where one can
    begin a name are the following tokens compared, so no runs of words are built.
    """
    word = [f"_word{i}" for i in range(max_words)]
    # Tokens are a column first, so that the text is split once.
    tokens = pieces.select("segment", "piece_no", word_tokens(F.col("text")).alias("toks"))
    following = [F.slice("toks", i + 1, F.greatest(F.size("toks"), F.lit(1))).alias(w) for i, w in enumerate(word)]
    runs = tokens.select("segment", "piece_no", F.inline(F.arrays_zip(*following)))
    parts = F.split("entity", " ", -1)
    names = dictionary.where(F.size(parts) <= max_words).select("entity", *[F.get(parts, F.lit(i)).alias(f"_name{i}") for i in range(max_words)])
    firsts = names.select(F.col("_name0").alias("entity")).distinct()
    begun = in_dictionary(runs.withColumnRenamed(word[0], "entity"), firsts).withColumnRenamed("entity", word[0])
    same = F.col(word[0]) == F.col("_name0")
    for i in range(1, max_words):
        same &= F.col(f"_name{i}").isNull() | (F.col(word[i]) == F.col(f"_name{i}"))
    return begun.join(small_side(names), same).select("segment", "piece_no", "entity").distinct()


def document_mentions(
    pieces: DataFrame,
    dictionary: DataFrame | Lookup,
    fragment: str = DEFAULT_FRAGMENT,
    body_only: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Distinct (doc_key, host, day, entity, *keep) for pieces passing the domain filter.

    A document is a distinct piece text: its key is a SHA-256 of the text, so
    identical records merge. The key and the host are computed before tokens
    are exploded, once per piece. With ``body_only`` only tokens after the
    first blank line count.
    """
    text = F.col("text")
    keyed = pieces.select(
        *keep,
        text_key(text).alias("doc_key"),
        crawl_host(text).alias("host"),
        crawl_day(header_value(text, "WARC-Date")).alias("day"),
        (body_after_header(text) if body_only else text).alias("scope"),
    ).filter(F.col("host").contains(fragment))
    tokens = keyed.select("doc_key", "host", "day", *keep, F.explode(word_tokens(F.col("scope"))).alias("entity"))
    hits = in_dictionary(tokens, dictionary)
    return hits.select("doc_key", "host", "day", "entity", *keep).distinct()


def entity_sets(mentions: DataFrame) -> DataFrame:
    """Per document: sorted distinct entities and their number."""
    grouped = mentions.groupBy("doc_key").agg(F.sort_array(F.collect_set("entity")).alias("entities"))
    return grouped.select("doc_key", "entities", F.size("entities").alias("n_entities"))


def entities_per_document(
    pieces: DataFrame, dictionary: DataFrame, fragment: str = DEFAULT_FRAGMENT
) -> DataFrame:
    """Distinct entity set of every passing document that mentions any entity."""
    return entity_sets(document_mentions(pieces, dictionary, fragment))


def small_initials(pieces: DataFrame, dictionary: DataFrame, fragment: str = DEFAULT_FRAGMENT) -> DataFrame:
    """How often each entity is written with a small initial in page text.

    Names that mostly are tend to be ordinary words, which create false links.
    Only text after a page's header counts, and identical pages count once:
    mentions are told apart by document and position, so no text is shuffled.
    Returns entity, mentions, small_initial and share.
    """
    text = F.col("text")
    keyed = pieces.select(
        text_key(text).alias("doc_key"), crawl_host(text).alias("host"), body_after_header(text).alias("body")
    ).filter(F.col("host").contains(fragment))
    words = keyed.select("doc_key", F.posexplode(word_tokens(F.col("body"), fold=False)).alias("position", "word"))
    named = words.select("doc_key", "position", F.lower("word").alias("entity"), F.col("word").rlike("^[a-z]").alias("small"))
    once = in_dictionary(named, dictionary).distinct()
    return once.groupBy("entity").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_if("small").alias("small_initial"),
        (F.count_if("small") / F.count(F.lit(1))).alias("share"),
    )


def entity_document_frequency(mentions: DataFrame) -> DataFrame:
    """Per entity: documents mentioning it and their distinct hosts."""
    return mentions.groupBy("entity").agg(
        F.count_distinct("doc_key").alias("documents"),
        F.count_distinct("host").alias("hosts"),
    )


def entity_mentions_by_host(mentions: DataFrame) -> DataFrame:
    """Per (host, entity): documents of that host mentioning the entity."""
    return mentions.groupBy("host", "entity").agg(F.count_distinct("doc_key").alias("documents"))


def entity_daily_mentions(mentions: DataFrame) -> DataFrame:
    """Per (crawl day, entity): documents mentioning the entity that day."""
    dated = mentions.filter(F.col("day").isNotNull())
    return dated.groupBy("day", "entity").agg(F.count_distinct("doc_key").alias("documents"))


def pair_evidence_documents(
    pieces: DataFrame, dictionary: DataFrame, a: str, b: str, fragment: str = DEFAULT_FRAGMENT
) -> DataFrame:
    """Documents whose entity set holds both ``a`` and ``b``, with url, host and time.

    Names are lower-cased; equal names, or names not in the dictionary, give no
    rows. The test runs on each passing piece's token array, so no token is
    exploded or shuffled.
    """
    a, b = a.lower(), b.lower()
    known = dictionary.filter(F.col("entity").isin(a, b)).select("entity").distinct().count()
    text = F.col("text")
    passing = pieces.select(text.alias("text"), crawl_host(text).alias("host")).filter(
        F.col("host").contains(fragment)
    )
    if a == b or known < 2:
        passing = passing.filter(F.lit(False))
    tokens = word_tokens(text)
    both = passing.filter(F.array_contains(tokens, a) & F.array_contains(tokens, b))
    docs = both.select(
        text_key(text).alias("doc_key"),
        header_value(text, "WARC-Target-URI").alias("url"),
        "host",
        crawl_time(header_value(text, "WARC-Date")).alias("crawl_time"),
    )
    return docs.dropDuplicates(["doc_key"])
