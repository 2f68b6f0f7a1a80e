"""Theme assignment using keyword rules, and audits of those rules.

A rule matches a review of its bank if one of its keywords is a substring of the lower-cased text, even inside a
word: "sign" matches "design". The matching rule with the lowest priority number wins. Each review is joined to a single
row containing all its bank's rules, which avoids join fan-out and the need to re-aggregate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans.sizing import broadcast_if_small

NO_THEME = "Other"

_RULE_MATCHES = "exists(rule.keywords, keyword -> contains(_text, keyword))"


def _deduplicate_keywords(theme_rules: DataFrame) -> DataFrame:
    return theme_rules.withColumn(
        "keywords", F.array_distinct(F.array_compact("keywords"))
    )


def _with_bank_rules(
    reviews: DataFrame,
    theme_rules: DataFrame,
    text_col: str = "review",
    bank_col: str = "bank",
) -> DataFrame:
    """Add the lower-cased ``_text`` and the bank's ``_rules`` in priority order."""
    rules_by_bank = (
        _deduplicate_keywords(theme_rules)
        .groupBy(F.col("bank").alias(bank_col))
        .agg(
            F.expr(
                "sort_array(collect_set(struct(int(priority) as priority, theme, keywords))) as _rules"
            )
        )
    )
    return reviews.withColumn("_text", F.lower(text_col)).join(
        broadcast_if_small(rules_by_bank), bank_col, "left"
    )


def explain_themes(
    reviews: DataFrame,
    theme_rules: DataFrame,
    text_col: str = "review",
    bank_col: str = "bank",
) -> DataFrame:
    """Set ``identified_theme``, and add the ``priority`` and ``matched_keyword`` of the first matching rule."""
    null_rule = (
        "cast(null as struct<priority int, theme string, keywords array<string>>)"
    )
    # coalesce short-circuits, so rules after the first match are not evaluated.
    first_match = f"aggregate(_rules, {null_rule}, (found, rule) -> coalesce(found, if({_RULE_MATCHES}, rule, null)))"
    matched = _with_bank_rules(reviews, theme_rules, text_col, bank_col).withColumn(
        "_rule", F.expr(first_match)
    )
    return matched.selectExpr(
        *[name for name in reviews.columns if name != "identified_theme"],
        f"coalesce(_rule.theme, '{NO_THEME}') as identified_theme",
        "_rule.priority as priority",
        "get(filter(_rule.keywords, keyword -> contains(_text, keyword)), 0) as matched_keyword",
    )


def with_themes(
    reviews: DataFrame,
    theme_rules: DataFrame,
    text_col: str = "review",
    bank_col: str = "bank",
) -> DataFrame:
    """Set ``identified_theme`` to the theme of the bank's first matching rule, or "Other" if none matches."""
    return explain_themes(reviews, theme_rules, text_col, bank_col).drop(
        "priority", "matched_keyword"
    )


def theme_rule_audit(reviews: DataFrame, theme_rules: DataFrame) -> DataFrame:
    """Count each keyword's matches: in total, shadowed by an earlier rule, and as the winning rule's only match."""
    keyword_hits = "filter(rule.keywords, keyword -> contains(_text, keyword))"
    matched_rules = f"filter(transform(_rules, rule -> struct(rule.priority, {keyword_hits} as hits)), rule -> size(rule.hits) > 0)"
    counts = (
        _with_bank_rules(reviews, theme_rules)
        .selectExpr("bank", f"posexplode({matched_rules}) as (earlier, rule)")
        .selectExpr(
            "bank",
            "rule.priority",
            "earlier",
            "size(rule.hits) as hits",
            "explode(rule.hits) as keyword",
        )
        .groupBy("bank", "priority", "keyword")
        .agg(
            F.expr("count(*) as hit_count"),
            F.expr("count_if(earlier > 0) as shadowed_count"),
            F.expr("count_if(earlier = 0 and hits = 1) as sole_count"),
        )
    )
    keywords = _deduplicate_keywords(theme_rules).selectExpr(
        "bank", "priority", "explode(keywords) as keyword", "theme"
    )
    return keywords.join(counts, ["bank", "priority", "keyword"], "left").fillna(0)


def theme_overlap(reviews: DataFrame, theme_rules: DataFrame) -> DataFrame:
    """For each overlapping pair of a bank's rules, count the reviews matched by each rule and by both.

    Reviews are pre-aggregated by their set of matching rules, so pairs are generated once per set, not per review.
    """
    matched = F.expr(f"filter(_rules, rule -> {_RULE_MATCHES}).priority as matched")
    rule_sets = (
        _with_bank_rules(reviews, theme_rules)
        .select("bank", matched)
        .groupBy("bank", "matched")
        .count()
    )
    # Include self-pairs, which give each rule's own match count.
    pairs = (
        rule_sets.selectExpr("*", "posexplode_outer(matched) as (place, priority_a)")
        .selectExpr(
            "bank",
            "count",
            "priority_a",
            "explode(slice(matched, place + 1, size(matched))) as priority_b",
        )
        .groupBy("bank", "priority_a", "priority_b")
        .agg(F.sum("count").alias("both_count"))
    )
    for side in "ab":
        rule_count = f"max(if(priority_a = priority_b, both_count, null)) over (partition by bank, priority_{side})"
        theme_names = theme_rules.selectExpr(
            "bank", f"priority as priority_{side}", f"theme as theme_{side}"
        )
        pairs = pairs.withColumn(f"count_{side}", F.expr(rule_count))
        pairs = pairs.join(
            broadcast_if_small(theme_names), ["bank", f"priority_{side}"]
        )
    return pairs.filter("priority_a < priority_b").select(
        "bank",
        "priority_a",
        "priority_b",
        "theme_a",
        "theme_b",
        "count_a",
        "count_b",
        "both_count",
    )
