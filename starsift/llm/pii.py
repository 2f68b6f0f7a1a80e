"""Information-theoretic PII sanitisation (based on Sánchez and Batet, 2016), using only built-in functions.

Masking an address is not enough if the remaining words can re-identify it. An entity c has information content
-log p(c), of which a term t reveals log(p(c | t) / p(c)), their pointwise mutual information. The ratio is the term's
*disclosure*: 0 if it reveals nothing about the entity and 1 if it identifies it. p(c) is the fraction of documents that
mention c, and p(c | t) is the fraction of documents containing t that mention c, at any distance from t.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.evaluation import pushdown_barrier, let
from starsift.llm import spans
from starsift.llm.entities import DETECTORS, Detector, find_entities, find_match_spans
from starsift.llm.plans import stored
from starsift.llm.texts import row_key, unnest_with_text, text_or_empty
from starsift.plans.sizing import broadcast_if_small, join_lookup

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_TERM_CHARACTER}+"
# A term is common if its document frequency exceeds both this count and this fraction of the sum over all terms.
# These thresholds only select the join strategy for its count; they never affect its score.
_COMMON_DOCUMENTS = 16
_COMMON_SHARE = 1e-6


@dataclass(frozen=True)
class Policy:
    """Settings for which entities to mask and how much the remaining text may disclose about them.

    A term is risky if its disclosure is at least ``max_disclosure`` and it co-occurs with the entity in at least
    ``min_contexts`` distinct contexts, so duplicated passages add no evidence. A context is the ``context`` characters
    on either side of the entity and of the term, and is used only to detect such duplicates.

    An entity with fewer contexts, such as an address that occurs once, is scored with a smoothed estimate instead:
    duplicates count once, and each term is assumed to occur in one additional random document. A unique term next to
    such an address therefore reaches 0.9 in a corpus of about a thousand documents or more.
    """

    detectors: tuple[Detector, ...] = DETECTORS
    max_disclosure: float = 0.9
    context: int = 80
    min_contexts: int = 2


def _extract_terms(text: Column) -> Column:
    raw_terms = F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM), 0))
    return F.array_distinct(F.transform(raw_terms, lambda term: F.lower(term)))


def _generalize_term(term: Column) -> Column:
    """Replace the second half of a term with a wildcard, e.g. ``19*`` for a year or ``zu*`` for a town."""
    return F.concat(
        F.substring(term, F.lit(1), (F.length(term) / 2).cast("int")), F.lit("*")
    )


def _matches_outside_entities(matches: Column, entity_spans: Column) -> Column:
    """Return the matches not contained in any entity span. ``entity_spans`` must be sorted by start offset."""

    def is_uncovered(match: Column, max_ends: Column) -> Column:
        n_started = spans.binary_search_max(
            F.size(entity_spans), lambda n: entity_spans[n - 1].start <= match.start
        )
        return F.coalesce(F.get(max_ends, n_started - 1), F.lit(0)) < match.end

    running_max_ends = spans.prefix_scan(entity_spans["end"], F.greatest)
    return let(
        running_max_ends,
        lambda max_ends: F.filter(matches, lambda match: is_uncovered(match, max_ends)),
    )


def _lookup_terms(text: Column, entries: Column, field: str) -> Column:
    """Find occurrences of the terms in the sorted ``entries`` by binary search, and attach each entry's ``field``."""

    def with_field(match: Column, term: Column) -> Column:
        candidate = F.get(
            entries,
            spans.binary_search_max(
                F.size(entries), lambda n: entries[n - 1].term <= term
            )
            - 1,
        )
        return match.withField(
            field,
            let(candidate, lambda entry: F.when(entry.term == term, entry[field])),
        )

    def lookup_match(match: Column) -> Column:
        return let(F.lower(match.value), lambda term: with_field(match, term))

    return F.filter(
        F.transform(find_match_spans(text, _TERM), lookup_match),
        lambda match: F.isnotnull(match[field]),
    )


def _to_mention(match: Column) -> Column:
    entity = F.concat_ws(":", match.kind, F.lower(match.value))
    return F.struct(
        match.start.alias("start"), match.end.alias("end"), entity.alias("entity")
    )


def _documents_with_entities(docs: DataFrame, policy: Policy) -> DataFrame:
    """Return ``key, text, mentions, terms, row`` for each document that mentions an entity."""
    mentions = F.sort_array(
        F.transform(find_entities(text_or_empty(), policy.detectors), _to_mention)
    )
    df = docs.select(
        "doc_id", "text", pushdown_barrier(mentions).alias("mentions")
    ).filter(F.size("mentions") > 0)
    text = text_or_empty()
    df = df.select(
        row_key().alias("key"),
        text.alias("text"),
        "mentions",
        _extract_terms(text).alias("terms"),
    )
    return stored(df.withColumn("row", F.monotonically_increasing_id()), "exposed")


def _entity_occurrences(pii_docs: DataFrame, policy: Policy) -> DataFrame:
    """Return the distinct context count (``places``) and combined context hash (``setting``) per ``row, entity``."""
    hashes = spans.context_hashes(F.col("text"), F.col("mentions"), policy.context)
    contexts = pii_docs.select(
        "row",
        F.inline(
            F.arrays_zip(F.col("mentions").alias("mention"), hashes.alias("around"))
        ),
    )
    contexts = (
        contexts.select("row", "mention.entity", "around")
        .distinct()
        .groupBy("row", "entity")
    )
    return stored(
        contexts.agg(
            F.count("*").alias("places"), F.bit_xor("around").alias("setting")
        ),
        "sightings",
    )


def _entity_stats(occurrences: DataFrame) -> DataFrame:
    """Return each entity's document count ``n_entity``, context set count ``n_settings`` and representative ``leader``.

    Entities with the same documents and the same duplicates among them have the same risky terms. Scoring only one
    representative avoids a cross product of every address with every name in documents such as directories.
    """
    duplicate_groups = occurrences.groupBy("entity", "setting").agg(
        F.count("*").alias("n"),
        F.min("row").alias("first"),
        F.bit_xor(F.xxhash64("row", "places")).alias("rows"),
    )
    entities = duplicate_groups.groupBy("entity").agg(
        F.sum("n").alias("n_entity"),
        F.count("*").alias("n_settings"),
        F.min("first").alias("first"),
        F.bit_xor(F.xxhash64("rows")).alias("rows"),
    )
    representative = F.min("entity").over(
        Window.partitionBy("n_entity", "first", "rows")
    )
    return stored(
        entities.withColumn("leader", representative).drop("first", "rows"), "entities"
    )


def _term_counts(docs: DataFrame, pii_docs: DataFrame) -> DataFrame:
    """Return the corpus document frequency of each term that shares a generalisation with a term in ``pii_docs``."""
    counts = (
        docs.select(F.explode(_extract_terms(text_or_empty())).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )
    prefix = _generalize_term(F.col("term")).alias("general")
    pii_prefixes = stored(
        pii_docs.select(F.explode("terms").alias("term")).select(prefix).distinct(),
        "generals",
    )
    return stored(
        join_lookup(
            counts.select("*", prefix), pii_prefixes, ["general"], ["term"], "inner"
        ),
        "terms",
    )


def _rare_terms(
    pii_docs: DataFrame, occurrences: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Return, per ``row``, a sorted ``rare`` array of ``term, n_term`` for terms within any of its entities' ``limit``.

    Any corpus has few common terms, so they are looked up map-side. Only the remaining terms are shuffled, once per
    document, and none is frequent enough to cause skew.
    """
    total = term_counts.agg(F.sum("n_term")).first()[0] or 0
    is_common = F.col("n_term") > max(_COMMON_DOCUMENTS, int(total * _COMMON_SHARE))
    is_rare = F.col("n_term") <= F.col("limit")
    limits = broadcast_if_small(
        occurrences.groupBy("row").agg(F.max("limit").alias("limit"))
    )
    doc_terms = pii_docs.join(limits, "row").select(
        "row", "limit", F.explode("terms").alias("term")
    )
    counts = term_counts.drop("general")
    doc_terms = join_lookup(doc_terms, counts.filter(is_common), ["term"], ["row"])
    uncommon_terms = (
        doc_terms.filter(F.isnull("n_term"))
        .drop("n_term")
        .join(counts.filter(~is_common), "term")
    )
    rare_terms = (
        doc_terms.filter(is_rare)
        .unionByName(uncommon_terms.filter(is_rare))
        .groupBy("row")
    )
    return stored(
        rare_terms.agg(
            F.sort_array(F.collect_list(F.struct("term", "n_term"))).alias("rare")
        ),
        "rare",
    )


def _count_cooccurrences(
    pii_docs: DataFrame, occurrences: DataFrame, rare_terms: DataFrame, policy: Policy
) -> DataFrame:
    """Count the documents and ``contexts`` in which each entity co-occurs with each term within its ``limit``.

    A term inside an entity span adds to the document count, as it does for ``n_term``, but contributes no context
    because it is masked.
    """

    def with_context_hashes(matches: Column) -> Column:
        hashes = spans.context_hashes(F.col("text"), matches, policy.context)
        return F.zip_with(
            matches,
            hashes,
            lambda match, context_hash: build_occurrence(
                F.lower(match.value), match.n_term, context_hash
            ),
        )

    def build_occurrence(term: Column, n_term: Column, context_hash: Column) -> Column:
        return F.struct(
            term.alias("term"), n_term.alias("n_term"), context_hash.alias("around")
        )

    term_occurrences = F.concat(
        F.transform(
            "rare",
            lambda entry: build_occurrence(
                entry.term, entry.n_term, F.lit(None).cast("long")
            ),
        ),
        let(
            _matches_outside_entities(
                _lookup_terms(F.col("text"), F.col("rare"), "n_term"), F.col("mentions")
            ),
            with_context_hashes,
        ),
    )
    doc_terms = pii_docs.join(broadcast_if_small(rare_terms), "row").select(
        "row", F.inline(term_occurrences)
    )
    is_rare = F.col("n_term") <= F.col("limit")
    doc_terms = doc_terms.repartition("row").distinct().groupBy("row", "term", "n_term")
    doc_terms = doc_terms.agg(
        F.count("around").alias("term_places"),
        F.bit_xor("around").alias("term_setting"),
    )
    n_contexts = F.greatest(
        F.count_distinct("setting", "term_setting"),
        F.expr("max(if(term_places > 0, places, 0))"),
    )
    pairs = (
        doc_terms.join(occurrences, "row")
        .filter(is_rare)
        .groupBy("entity", "n_entity", "n_settings", "term", "n_term")
    )
    return pairs.agg(F.count("*").alias("n_both"), n_contexts.alias("contexts"))


def _generalization_counts(
    pii_docs: DataFrame, occurrences: DataFrame, risky_terms: DataFrame
) -> DataFrame:
    """Compute ``n_general_both`` per risky entity and generalisation: ``n_both`` summed over all terms, rare or not."""
    doc_terms = pii_docs.selectExpr("row", "explode(terms) as term").withColumn(
        "general", _generalize_term(F.col("term"))
    )
    doc_terms = join_lookup(
        doc_terms,
        risky_terms.select("general").distinct(),
        ["general"],
        ["row"],
        "inner",
    )
    pairs = (
        doc_terms.groupBy("row", "general")
        .count()
        .join(occurrences.select("row", "entity"), "row")
    )
    pairs = join_lookup(
        pairs,
        risky_terms.select("entity", "general").distinct(),
        ["entity", "general"],
        ["row"],
        "inner",
    )
    return pairs.groupBy("entity", "general").agg(
        F.sum("count").alias("n_general_both")
    )


def _score_risky_terms(
    docs: DataFrame, pii_docs: DataFrame, policy: Policy
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the representative entities' risky terms, all entities with their ``leader``, and :func:`_rare_terms`."""
    prior = F.col("n_entity") / docs.count()

    def compute_disclosure(probability: Column) -> Column:
        return F.coalesce(
            F.try_divide(F.log(probability / prior), -F.log(prior)), F.lit(0.0)
        )

    occurrences = _entity_occurrences(pii_docs, policy)
    entities = _entity_stats(occurrences)
    # Above this document frequency, a term cannot reach the threshold even if it is in all of the entity's documents.
    max_doc_freq = F.ceil(F.col("n_entity") * F.pow(prior, policy.max_disclosure - 1))
    representatives = (
        entities.filter(F.col("entity") == F.col("leader"))
        .drop("leader")
        .withColumn("limit", max_doc_freq)
    )
    occurrences = stored(
        join_lookup(occurrences, representatives, ["entity"], ["row"], "inner"),
        "leaders",
    )
    term_counts = _term_counts(docs, pii_docs)
    rare_terms = _rare_terms(pii_docs, occurrences, term_counts)
    has_min_contexts = F.col("contexts") >= policy.min_contexts
    needs_smoothing = (F.col("n_settings") < policy.min_contexts) & (
        F.col("contexts") > 0
    )
    smoothed = (F.least("contexts", "n_both") + prior) / (F.col("n_term") + 1)
    posterior = F.when(has_min_contexts, F.col("n_both") / F.col("n_term")).otherwise(
        smoothed
    )
    pairs = _count_cooccurrences(pii_docs, occurrences, rare_terms, policy).filter(
        has_min_contexts | needs_smoothing
    )
    risky_terms = pairs.withColumn("disclosure", compute_disclosure(posterior))
    risky_terms = risky_terms.filter(F.col("disclosure") >= policy.max_disclosure)
    risky_terms = stored(
        risky_terms.withColumn("general", _generalize_term(F.col("term"))), "pairs"
    )
    # Score each generalisation using the summed counts of all terms that share it.
    prefix_counts = term_counts.groupBy("general").agg(
        F.sum("n_term").alias("n_general")
    )
    risky_terms = risky_terms.join(
        _generalization_counts(pii_docs, occurrences, risky_terms),
        ["entity", "general"],
    )
    risky_terms = join_lookup(risky_terms, prefix_counts, ["general"], ["entity"])
    is_safe = (
        compute_disclosure(F.col("n_general_both") / F.col("n_general"))
        < policy.max_disclosure
    )
    generalisation = F.when(is_safe, F.col("general")).alias("generalisation")
    return (
        risky_terms.select("entity", "term", "disclosure", generalisation),
        entities,
        rare_terms,
    )


def find_risky_terms(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return ``entity, term, disclosure, generalisation`` per risky term; ``generalisation`` is null if also risky."""
    risky_terms, entities, _ = _score_risky_terms(
        docs, _documents_with_entities(docs, policy), policy
    )
    return entities.join(
        risky_terms.withColumnRenamed("entity", "leader"), "leader"
    ).select(*risky_terms.columns)


def _build_span(
    match: Column, rank: Column, kind: Column, substitute: Column
) -> Column:
    fields = {
        "start": match.start,
        "rank": rank,
        "end": match.end,
        "kind": kind,
        "substitute": substitute,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _term_spans(
    text: Column, entity_spans: Column, redactions: Column, rank: int
) -> Column:
    """Build spans for the ``redactions`` terms outside entities, generalising or removing each per its ``generalise``.

    Entities and terms are sorted and binary-searched because a document such as a directory may have thousands of both.
    """

    def to_redaction_span(match: Column) -> Column:
        kind = F.when(match.generalise, "generalised").otherwise("removed")
        substitute = F.when(match.generalise, _generalize_term(match.value)).otherwise(
            "[REMOVED]"
        )
        return _build_span(match, F.lit(rank), kind, substitute)

    return F.transform(
        _matches_outside_entities(
            _lookup_terms(text, redactions, "generalise"), entity_spans
        ),
        to_redaction_span,
    )


def _apply_policy(docs: DataFrame, policy: Policy, passthrough: Column) -> DataFrame:
    """Return each document's ``spans`` and sanitised ``text``, with ``passthrough`` aliased as ``row``."""
    pii_docs = _documents_with_entities(docs, policy)
    risky_terms, _, rare_terms = _score_risky_terms(docs, pii_docs, policy)
    risky_terms = stored(risky_terms, "risky")
    # Join on term first to limit fan-out: a term rarely discloses many representatives, but each may have many terms.
    candidates = join_lookup(
        rare_terms.selectExpr("row", "explode(rare.term) as term"),
        risky_terms,
        ["term"],
        ["row"],
        "inner",
    )
    doc_entities = pii_docs.selectExpr(
        "row", "key", "explode(array_distinct(mentions.entity)) as entity"
    )
    redactions = (
        candidates.join(doc_entities, ["row", "entity"])
        .groupBy("key", "term")
        .agg(F.every(F.isnotnull("generalisation")).alias("generalise"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("term", "generalise"))).alias(
                "treatment"
            )
        )
    )
    df = docs.select(
        passthrough.alias("row"), F.col("text").cast("string"), row_key().alias("key")
    )
    df = df.join(broadcast_if_small(stored(redactions, "treatments")), "key", "left")

    def with_term_spans(entity_spans: Column) -> Column:
        term_spans = _term_spans(
            F.col("text"), entity_spans, F.col("treatment"), len(policy.detectors)
        )
        return F.when(F.isnull("treatment"), entity_spans).otherwise(
            F.sort_array(F.concat(entity_spans, term_spans))
        )

    mask_spans = F.transform(
        find_entities(text_or_empty(), policy.detectors),
        lambda match: _build_span(
            match,
            match.rank,
            match.kind,
            F.concat(F.lit("["), F.upper(match.kind), F.lit("]")),
        ),
    )
    df = df.select(
        "row",
        "text",
        pushdown_barrier(let(F.sort_array(mask_spans), with_term_spans)).alias("spans"),
    )
    sanitised_text = spans.replace(
        F.col("text"), F.col("spans"), lambda span: span.substitute
    )
    return df.select("row", "spans", sanitised_text.alias("text"))


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Redact PII and return each row's ``doc_id``, ``spans`` (sorted by start, then detector) and sanitised ``text``.

    Each entity is replaced with its kind, e.g. ``[EMAIL]``. In documents that mention it, its risky terms are
    ``generalised`` where that is safe and ``removed`` otherwise. Documents without entities are unchanged but count
    towards all statistics. An entity that occurs in every document carries no information and has no risky terms.

    Null text has no spans and stays null. Rows with null or duplicate IDs are treated as separate documents. Texts are
    scanned in full and other columns are ignored. Empty input returns an empty result.
    """
    return _apply_policy(docs, policy, F.col("doc_id")).withColumnRenamed(
        "row", "doc_id"
    )


def sanitise_documents(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Redact ``text`` as in :func:`sanitise`, preserving all rows and columns. Rows without spans are unchanged."""
    df = _apply_policy(docs, policy, F.struct("*"))
    return unnest_with_text(
        df.withColumn("text", F.expr("if(size(spans) > 0, text, null)")), "text"
    )
