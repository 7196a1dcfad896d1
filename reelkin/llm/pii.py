"""Redact PII and the terms that could re-identify it. Only SQL functions are used.

Masking an email address is not enough if a rare surname occurs only alongside that address.
Following C-sanitisation (Sánchez and Batet, 2016), a term ``t`` discloses the fraction

    PMI(e, t) / IC(e)  =  log(P(e | t) / P(e)) / -log(P(e))

of the information in a protected entity ``e``, with all probabilities estimated from the corpus.
A term that reaches the threshold is generalised, or removed if its generalised form does too.

Every entity is scored, even if it occurs only once. With raw counts, every word unique to its text
would disclose it. Counts are therefore discounted unless the pair co-occurs in several texts or
the term is linked to the entity: it is part of the entity's value, or a name-like word near it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.frames import salted_join, let, pack_row_struct
from reelkin.llm.spans import extract_excerpts, find_match_spans, redact
from reelkin.workspace import materialize_scratch_table

TERM = r"[\p{L}\p{M}\p{N}]+"
# A term that starts with a capital letter or a letter from a caseless script.
NAME = r"(?<![\p{L}\p{M}\p{N}])[\p{Lu}\p{Lt}\p{Lo}][\p{L}\p{M}\p{N}]*"
CONTEXT_CODE_POINTS = 64
TERM_KIND = "term"
EMBEDDED_KIND = "embedded"
REMOVED = "[REMOVED]"
_FINDINGS_TYPE = (
    "array<struct<start: bigint, end: bigint, kind: string, replacement: string>>"
)


class PiiDetector(NamedTuple):
    """Rules for detecting, validating and normalising one kind of PII."""

    hint: str  # cheap prefilter pattern that every match contains
    pattern: str
    is_valid: Callable[[Column], Column]
    entity: Callable[[Column], Column]  # maps a value to its canonical form
    # The greedy pattern also consumes a number that follows a value, invalidating the match.
    # This stricter fallback still finds the value and reports it as an ``EMBEDDED_KIND`` span.
    usual_form: str | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, idx: Column) -> Column:
        weighted = digit.cast("int") * (1 + idx % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and deep recursion in the JVM regex engine on long runs of letters or digits.
PII_DETECTORS = {
    "email": PiiDetector(
        r"@[A-Za-z0-9-]",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    "ip": PiiDetector(
        r"\.[0-9]++\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
        lambda value: value,
    ),
    "card": PiiDetector(
        r"[0-9][ 0-9-]{11}",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        _extract_digits,
        usual_form=r"\b(?:[0-9]{15,16}|[0-9]{4}(?:-[0-9]{4}){3})\b",
    ),
    "phone": PiiDetector(
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        _extract_digits,
        usual_form=r"\+[0-9]{1,3} \(?[0-9]{3}\)? [0-9]{3}[ -][0-9]{4}\b",
    ),
}


def initials(term: Column) -> Column:
    """Generalise a term to its first two characters and an ellipsis."""
    return F.concat(F.substring(term, 1, 2), F.lit("…"))


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    min_support: int = 2,
    generalise: Callable[[Column], Column] = initials,
) -> DataFrame:
    """Sanitise ``text`` and add a ``pii`` column listing the replaced spans.

    Protected entities are the values matched by :data:`PII_DETECTORS`. They are masked with
    placeholders, and terms that disclose an entity are replaced in the texts that contained it.
    Texts with no entities, including null and empty ones, are unchanged and have no spans. All rows
    are kept, and identical texts get identical results. Spans are ``(start, end, kind,
    replacement)``, with code point offsets into the original text, ordered by start and then kind.

    Args:
        docs: A DataFrame with a ``text`` column.
        max_disclosure: Replace terms that disclose at least this fraction of an entity's
            information.
        min_support: The number of distinct texts in which a term and an entity must co-occur for
            raw counts to be used. Below that, this value is subtracted from their joint document
            count to discount chance co-occurrence, unless the term is linked to the entity.
        generalise: Maps a lowercase term to a broader one, or to null if it has none.
    """
    if not 0 < max_disclosure <= 1:
        raise ValueError("max_disclosure must be above 0 and at most 1")
    text = F.col("text")
    key = F.unhex(F.sha2(text, 256)).alias("key")
    matches_hint = reduce(
        or_, [text.rlike(detector.hint) for detector in PII_DETECTORS.values()]
    )
    is_candidate = F.coalesce(text.rlike("[0-9@]") & matches_hint, F.lit(False))

    texts = materialize_scratch_table(
        docs.filter(is_candidate)
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
        .select(key, "text", "copies", _detect_identifiers(text).alias("identifiers"))
    )
    disclosing_terms = _find_disclosing_terms(
        docs, texts, max_disclosure, min_support, generalise
    )
    findings = texts.join(
        _find_term_spans(texts, disclosing_terms, generalise), "key", "left"
    )
    results = findings.select(
        "key", "text", _combine_and_sort_spans("identifiers", "terms").alias("pii")
    ).select(
        "key",
        redact(text, F.col("pii"), lambda span: span["replacement"]).alias("text"),
        "pii",
    )

    candidates = materialize_scratch_table(
        docs.filter(is_candidate).select(_pack_row_without_text(docs), key)
    )
    sanitised = salted_join(candidates, results, "key").select(_restore_text(), "pii")
    unchanged = docs.filter(~is_candidate).select(
        pack_row_struct(docs, ["pii"]), F.array().cast(_FINDINGS_TYPE)
    )
    return unchanged.union(sanitised).toDF("row", "pii").select("row.*", "pii")


def sanitise_texts(docs: DataFrame, **options: object) -> DataFrame:
    """Apply :func:`sanitise` and return only the original columns of ``docs``."""
    sanitised = sanitise(
        docs.select(_pack_row_without_text(docs, ()), "text"), **options
    )
    return sanitised.select(_restore_text()).select("row.*")


def _pack_row_without_text(
    docs: DataFrame, without: tuple[str, ...] = ("pii",)
) -> Column:
    """Pack the input row into a struct, blanking ``text`` to avoid storing it twice."""
    return pack_row_struct(docs, without).withField("text", F.lit("")).alias("row")


def _restore_text() -> Column:
    return F.col("row").withField("text", F.col("text")).alias("row")


def _span(match: Column, kind: str, replacement: Column, entity: Column) -> Column:
    """Build a span struct whose field order defines how spans sort."""
    return F.struct(
        match["start"].alias("start"),
        F.lit([*PII_DETECTORS, EMBEDDED_KIND, TERM_KIND].index(kind)).alias(
            "precedence"
        ),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        replacement.alias("replacement"),
        entity.alias("entity"),
    )


def _detect_identifiers(text: Column) -> Column:
    def run_detector(kind: str, detector: PiiDetector) -> Column:
        def find_valid_matches(pattern: str) -> Column:
            matches = find_match_spans(text, pattern)
            return F.filter(matches, lambda match: detector.is_valid(match["value"]))

        def build_span(match: Column, span_kind: str) -> Column:
            entity = F.concat(F.lit(f"{kind}:"), detector.entity(match["value"]))
            return _span(match, span_kind, F.lit(f"[{kind.upper()}]"), entity)

        spans = F.transform(
            find_valid_matches(detector.pattern), lambda match: build_span(match, kind)
        )
        if detector.usual_form:
            embedded_spans = F.transform(
                find_valid_matches(detector.usual_form),
                lambda m: build_span(m, EMBEDDED_KIND),
            )
            spans = let(
                F.sort_array(F.concat(spans, embedded_spans)), _dedupe_spans_by_start
            )
        return F.when(text.rlike(detector.hint), spans).otherwise(F.array())

    return F.concat(
        *(run_detector(kind, detector) for kind, detector in PII_DETECTORS.items())
    )


def _dedupe_spans_by_start(spans: Column) -> Column:
    return F.filter(
        spans, lambda span, i: ~span["start"].eqNullSafe(F.get(spans, i - 1)["start"])
    )


def _combine_and_sort_spans(*span_columns: str) -> Column:
    spans = F.sort_array(F.flatten(F.array_compact(F.array(*span_columns))))
    return F.transform(spans, lambda span: span.dropFields("precedence", "entity"))


def _words(text: Column, pattern: str = TERM) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _normalize_terms(words: Column, generalise: Callable[[Column], Column]) -> Column:
    """Return the distinct lowercase forms of ``words`` and their generalised forms."""
    terms = F.array_distinct(F.transform(words, lambda term: F.lower(term)))
    return let(
        terms, lambda arr: F.array_union(arr, F.transform(arr, lambda t: generalise(t)))
    )


def _explode_terms(generalise: Callable[[Column], Column]) -> Column:
    """Explode ``text`` into one row per distinct lowercase term or generalised form."""
    return F.explode(_normalize_terms(_words(F.col("text")), generalise)).alias("term")


def _extract_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return ``(key, entity, cohort, entity_docs)`` for each entity in each text.

    Entities that occur in exactly the same texts, such as those in an address list, have identical
    co-occurrence counts with every term. They are grouped into a cohort and scored once.
    """
    entity = F.explode(F.array_distinct("identifiers.entity")).alias("entity")
    mentions = texts.select("key", "copies", entity)
    text_set_hash = F.sum(F.xxhash64("key").cast("decimal(28)")).alias("text_set")
    cohorts = mentions.groupBy("entity").agg(
        F.struct(text_set_hash, F.count("*").alias("support")).alias("cohort"),
        F.sum("copies").alias("entity_docs"),
    )
    return salted_join(mentions.drop("copies"), cohorts, "entity")


def _extract_entity_terms(
    texts: DataFrame, generalise: Callable[[Column], Column]
) -> DataFrame:
    """Return ``(key, entity, term)`` for an entity's words and nearby names left after masking."""
    text, spans = F.col("text"), F.col("spans")

    def extract_linked_terms(value: Column, context: Column) -> Column:
        words = F.concat(_words(value), _words(value, r"\p{L}+"), _words(context, NAME))
        return _normalize_terms(words, generalise)

    linked_terms = F.zip_with(
        extract_excerpts(text, spans),
        extract_excerpts(text, spans, CONTEXT_CODE_POINTS),
        extract_linked_terms,
    )
    unmasked_terms = _normalize_terms(
        _words(redact(text, spans, lambda _: F.lit(" "))), generalise
    )
    entity_terms = materialize_scratch_table(
        texts.filter(F.array_size("identifiers") > 0)
        .withColumn("spans", F.sort_array("identifiers"))
        .withColumn("ties", linked_terms)
        .withColumn("exposed", F.array_intersect(F.flatten("ties"), unmasked_terms))
        .select("key", "spans.entity", "ties", "exposed")
    )
    return (
        entity_terms.select("key", F.inline(F.arrays_zip("entity", "ties")))
        .select("key", "entity", F.explode("ties").alias("term"))
        .join(
            entity_terms.select("key", F.explode("exposed").alias("term")),
            ["key", "term"],
        )
    )


def _find_disclosing_terms(
    docs: DataFrame,
    texts: DataFrame,
    max_disclosure: float,
    min_support: int,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return ``(key, term)`` for each term or generalised form disclosing an entity in its text."""
    num_docs = max(docs.count(), 1)

    def is_disclosing(joint_count_col: str) -> Column:
        # PMI >= threshold * IC, without logarithms.
        prior = F.col("entity_docs") / num_docs
        return F.col(joint_count_col) / F.col("term_docs") >= F.pow(
            prior, 1 - max_disclosure
        )

    # An entity that appears in every document has zero information content.
    mentions = materialize_scratch_table(
        _extract_entity_mentions(texts).filter(F.col("entity_docs") < num_docs)
    )
    linked_terms = (
        _extract_entity_terms(texts, generalise)
        .join(mentions, ["key", "entity"])
        .select("key", "cohort", "term", F.lit(True).alias("tied"))
        .distinct()
    )
    max_entity_counts = mentions.groupBy("key").agg(
        F.max("entity_docs").alias("entity_docs")
    )
    candidate_terms = texts.join(max_entity_counts, "key").select(
        "key", "copies", "entity_docs", _explode_terms(generalise)
    )
    doc_frequencies = (
        docs.select(_explode_terms(generalise))
        .groupBy("term")
        .agg(F.count("*").alias("term_docs"))
    )
    # Prune before joining terms to entities. A term too common to disclose its text's most frequent
    # entity, even if it occurred in all of that entity's documents, cannot disclose the others.
    rare_terms = (
        salted_join(candidate_terms, doc_frequencies, "term")
        .filter(is_disclosing("entity_docs"))
        .drop("entity_docs")
    )
    cooccurrences = materialize_scratch_table(
        rare_terms.join(mentions.drop("entity").distinct(), "key")
        .filter(is_disclosing("entity_docs"))
        .join(linked_terms, ["key", "cohort", "term"], "left")
        .withColumn("pair", F.struct("cohort", "term"))
    )
    use_raw_count = (F.count("*") >= min_support) | (F.count("tied") > 0)
    discount = F.when(use_raw_count, 0).otherwise(min_support)
    disclosing_pairs = (
        cooccurrences.groupBy("pair", "entity_docs", "term_docs")
        .agg((F.sum("copies") - discount).alias("joint_docs"))
        .filter(is_disclosing("joint_docs"))
    )
    disclosing_terms = salted_join(
        cooccurrences.select("key", "pair"), disclosing_pairs.select("pair"), "pair"
    )
    return materialize_scratch_table(
        disclosing_terms.select("key", "pair.term").distinct()
    )


def _find_term_spans(
    texts: DataFrame,
    disclosing_terms: DataFrame,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return ``(key, terms)`` with a replacement span for each occurrence of a disclosing term."""
    disclosing_forms = disclosing_terms.withColumnRenamed("term", "general").withColumn(
        "removed", F.lit(REMOVED)
    )
    replacements = (
        disclosing_terms.withColumn("general", generalise(F.col("term")))
        .join(disclosing_forms, ["key", "general"], "left")
        .select(
            "key",
            "term",
            F.coalesce("removed", "general", F.lit(REMOVED)).alias("instead"),
        )
    )
    occurrences = (
        texts.join(disclosing_terms.select("key").distinct(), "key")
        .select("key", F.explode(find_match_spans(F.col("text"), TERM)).alias("match"))
        .withColumn("term", F.lower("match.value"))
    )
    span = _span(F.col("match"), TERM_KIND, F.col("instead"), F.lit(""))
    matches = occurrences.join(replacements, ["key", "term"])
    return matches.groupBy("key").agg(F.collect_list(span).alias("terms"))
