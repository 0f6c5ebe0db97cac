"""Probabilistic record linkage between books and deal lines that cannot be resolved by ISBN.

Candidate books are generated from a line's ASINs and title. Either can be wrong: ASINs are shared
or retired, titles are mistyped or ambiguous, and books are reissued. Lines that do resolve by ISBN
provide the training labels. One logistic model scores each candidate from its evidence, and a
second rescores it against the line's other candidates. Both are then applied to unresolved lines.

Thousands of books and lines can share a title. In that case, books with identical features are
scored once as a candidate group (the ``crowd`` column), weighted by the number of books in it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bit_xor,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    sort_array,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from bindery.concurrency import run_concurrently
from bindery.functions.missing import all_nonblank
from bindery.models.linear import fit_predict_classifier
from bindery.operators.fuzzy import find_fuzzy_matches
from bindery.operators.joins import (
    full_outer_merge,
    inner_lookup,
    left_lookup,
    semi_join,
)
from bindery.operators.salting import salted_lookup
from bindery.plans.catalog.books import extract_main_section
from bindery.plans.catalog.identifiers import resolve_canonical_asins
from bindery.plans.deals.resolution import (
    active_editions,
    cleaned_items,
    comparable_title,
    isbn_items,
)
from bindery.scratch import materialize
from bindery.sinks.publish import replace_table_and_schema
from bindery.sinks.tables import Table, Warehouse
from bindery.sources.feeds import FeedReader, make_feed_reader

# The source of an ASIN match, or the edit distance of a title match.
EVIDENCE_TYPES = (
    "catalog_asin",
    "kep_asin",
    "document_asin",
    "title_0",
    "title_1",
    "title_2",
)

_MATCH_KEYS = ("row_id", "isbn13")

# Candidate columns that are passed through scoring.
_CANDIDATE_COLUMNS = (*_MATCH_KEYS, "crowd", "n_books", "evidence", "open", "label")

# The columns that determine a deal line's matches.
_MATCH_INPUT_COLUMNS = ("isbns", "asins", "title", "category")

# Smoothing term that keeps the odds finite.
_MIN_PROBABILITY = 1e-4


def link_unresolved_lines(
    lines: DataFrame,
    feeds: FeedReader,
    *,
    members: Table | None = None,
    crowded_above: int = 100,
) -> DataFrame:
    """Score the candidate books for each line that lists no active ISBN.

    Returns ``row_id``, ``isbn13``, ``confidence``, the ``evidence`` types, ``crowd``, ``n_books``
    and the line's original columns. A line with no candidates appears once, with no books and a
    confidence of 0.

    When more than ``crowded_above`` books share an ASIN or title, those with identical features
    are collapsed into one row with a group ID (``crowd``) instead of an ISBN. Its confidence
    applies to each of its ``n_books``: all group members except those with their own row for that
    line. Group membership is written to ``members``, so the threshold never drops a candidate.

    Every report repeats earlier campaigns, so lines are deduplicated on their match inputs first.
    """
    unique_lines = materialize(
        lines.groupBy(*_MATCH_INPUT_COLUMNS).agg(F.min("row_id").alias("row_id")),
        "deal-cases",
    )
    editions = active_editions(feeds("pricing")).dropna()
    isbn_matches = (
        salted_lookup(isbn_items(unique_lines), editions, "isbn")
        .select(*_MATCH_KEYS)
        .distinct()
    )
    ground_truth, profiles, (line_keys, book_keys) = run_concurrently(
        lines.sparkSession,
        lambda: materialize(isbn_matches, "isbn-links"),
        lambda: materialize(
            _build_book_profiles(feeds("books"), editions), "book-profiles"
        ),
        lambda: _build_blocking_keys(unique_lines, feeds),
    )
    book_keys = materialize(
        _with_candidate_groups(book_keys, profiles, crowded_above), "crowds"
    )
    if members:
        replace_table_and_schema(
            book_keys.select("crowd", "isbn13").dropna().distinct(), members
        )
    candidates = materialize(
        _generate_candidates(line_keys, book_keys, ground_truth), "suggested-links"
    )
    enriched = materialize(
        _with_subject_fit(candidates, ground_truth, unique_lines, profiles),
        "fitted-links",
    )
    matches = unique_lines.join(_score_matches(enriched, ground_truth), "row_id").drop(
        "row_id"
    )
    return inner_lookup(lines, matches, _MATCH_INPUT_COLUMNS).select(
        *_MATCH_KEYS,
        "confidence",
        "evidence",
        "crowd",
        "n_books",
        *lines.drop("row_id").columns,
    )


def deal_match_model(
    spark: SparkSession, data_dir: str, members: Table | None = None
) -> DataFrame:
    """Return candidate books and match probabilities for deal lines not resolved by ISBN."""
    feeds = make_feed_reader(spark, data_dir)
    members = members or Warehouse.scratch(spark).table("crowd_members")
    line_cols = ["row_id", "report_date", "campaign_id", "title"]
    return link_unresolved_lines(feeds("deal_rows"), feeds, members=members).select(
        *line_cols, "isbn13", "confidence", "evidence", "crowd", "n_books"
    )


def _score_matches(candidates: DataFrame, ground_truth: DataFrame) -> DataFrame:
    # Exclude partially resolved lines from training: their unknown ISBNs may refer to other books.
    line_status = ground_truth.groupBy("row_id").agg(
        bool_and(isnotnull("isbn13")).alias("known"),
        bool_and(isnull("isbn13")).alias("open"),
    )
    features = _build_features()
    is_ungrouped = isnull("crowd")
    label = when(col("known"), (is_ungrouped & isnotnull("correct")).cast("double"))
    examples = (
        candidates.join(
            ground_truth.withColumn("correct", lit(True)), list(_MATCH_KEYS), "left"
        )
        .join(
            line_status.join(_get_best_evidence_per_line(candidates), "row_id"),
            "row_id",
        )
        .withColumns({**features, "label": label})
    )
    scored = _rescore_competing_candidates(
        _predict_match_probability(examples, list(features))
    )
    return (
        line_status.filter("open")
        .join(scored.filter("open"), "row_id", "left")
        .select(
            "row_id",
            when(is_ungrouped, col("isbn13")).alias("isbn13"),
            zeroifnull("prediction").alias("confidence"),
            array_join("evidence", ",").alias("evidence"),
            "crowd",
            zeroifnull("n_books").alias("n_books"),
        )
    )


def _predict_match_probability(
    examples: DataFrame, feature_cols: list[str]
) -> DataFrame:
    materialized = materialize(
        examples.select(*_CANDIDATE_COLUMNS, *feature_cols), "link-examples"
    )
    scored = fit_predict_classifier(
        materialized, feature_cols, ridge=0.002, weight="n_books"
    )
    return scored.select(*_CANDIDATE_COLUMNS, "prediction")


def _rescore_competing_candidates(candidates: DataFrame) -> DataFrame:
    """Adjust each ``prediction`` using the scores of the line's other candidates.

    Two books can each score highly on their own, although most lines refer to just one. A line
    whose probabilities sum to several books is treated as a boxed set, whose books do not compete.
    """
    candidates = materialize(
        candidates.withColumnRenamed("prediction", "chance"), "single-links"
    )
    prob, total_prob = col("chance"), col("total")
    odds = (prob + _MIN_PROBABILITY) / (1 - prob + _MIN_PROBABILITY)
    line_totals = candidates.groupBy("row_id").agg(
        F.sum(prob * col("n_books")).alias("total"),
        F.sum(odds * col("n_books")).alias("all_odds"),
    )
    features = {
        "log_odds": log(odds),
        "odds_share": odds / (1 + col("all_odds")),
        "rival_chances": least(total_prob - prob, lit(1.0)),
        "boxed_set": total_prob - prob > 1.5,
    }
    return _predict_match_probability(
        inner_lookup(candidates, line_totals, "row_id").withColumns(features),
        list(features),
    )


def _build_features() -> dict[str, Column]:
    by_asin = col("by_asin")
    both_agree = col("both_agree")
    return {
        **{
            evidence_type: array_contains("evidence", evidence_type)
            for evidence_type in EVIDENCE_TYPES
        },
        "by_asin": by_asin,
        "both_agree": both_agree,
        "asin_share": col("asin_share"),
        "title_share": col("title_share"),
        "sole_title": col("title_share") == 1,
        "main_edition": col("main_edition"),
        "asin_names_another": col("any_asin") & ~by_asin,
        "both_name_another": col("any_agreement") & ~both_agree,
        "nearer_title_exists": ~by_asin & (col("nearest") < col("distance")),
        "subject_misfit": when(~by_asin, col("best_fit") - col("fit")),
        "subject_lead": when(~by_asin, col("fit") - col("worst_fit")),
        "undocumented": isnull("documented"),
        "on_sale": col("n_editions") > 0,
        "editions": log1p("n_editions"),
        "reissued": col("reissued"),
    }


def _with_subject_fit(
    candidates: DataFrame,
    ground_truth: DataFrame,
    lines: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Add the book's profile and ``fit``, its section's share of the category's resolved deals."""

    def with_category_and_profile(matches: DataFrame) -> DataFrame:
        categorised = matches.join(lines.select("row_id", "category"), "row_id")
        return left_lookup(categorised, profiles, "isbn13", null_safe=False)

    group_cols = ["category", "section"]
    counts = (
        with_category_and_profile(ground_truth)
        .dropna(subset="section")
        .groupBy(*group_cols)
        .count()
    )
    fit = col("count") / F.sum("count").over(Window.partitionBy("category"))
    enriched = left_lookup(
        with_category_and_profile(candidates),
        counts.select(*group_cols, fit.alias("fit")),
        group_cols,
    )
    return enriched.withColumn("fit", when(isnotnull("section"), zeroifnull("fit")))


def _build_book_profiles(books: DataFrame, editions: DataFrame) -> DataFrame:
    """Return each book's section, active edition count and whether its ISBN was remapped."""
    sections = books.groupBy(col("primary_isbn").alias("isbn13")).agg(
        F.min(extract_main_section()).alias("section"), lit(True).alias("documented")
    )
    current_isbns = editions.select("isbn13", lit(False).alias("moved"))
    remapped_isbns = editions.filter("isbn != isbn13").select("isbn", lit(True))
    edition_stats = (
        current_isbns.union(remapped_isbns)
        .groupBy("isbn13")
        .agg(
            count_if(~col("moved")).alias("n_editions"),
            bool_or("moved").alias("reissued"),
        )
    )
    return full_outer_merge(sections, edition_stats, "isbn13")


def _get_best_evidence_per_line(candidates: DataFrame) -> DataFrame:
    """Aggregate the strongest evidence across each line's candidates."""
    return candidates.groupBy("row_id").agg(
        bool_or("by_asin").alias("any_asin"),
        bool_or("both_agree").alias("any_agreement"),
        F.min("distance").alias("nearest"),
        F.max("fit").alias("best_fit"),
        F.min("fit").alias("worst_fit"),
    )


def _with_candidate_groups(
    book_keys: DataFrame, profiles: DataFrame, crowded_above: int
) -> DataFrame:
    """Add a group ID (``crowd``) and ``crowd_size`` to equivalent books under hot blocking keys.

    Books in a group have the same hot keys and the same profile. The group ID is the lowest ISBN.
    """
    is_hot_key = col("n_books") > crowded_above
    keys_hash = bit_xor(xxhash64(*book_keys.drop("isbn13").columns)).alias("all_clues")
    hot_key_books = book_keys.filter(is_hot_key).groupBy("isbn13").agg(keys_hash)
    books = left_lookup(hot_key_books, profiles, "isbn13")
    group_cols = books.drop("isbn13").columns
    groups = books.groupBy(*group_cols).agg(
        F.min("isbn13").alias("crowd"), count("*").alias("crowd_size")
    )
    members = inner_lookup(books, groups.filter("crowd_size > 1"), group_cols).drop(
        *group_cols
    )
    return left_lookup(book_keys, members, "isbn13", where=is_hot_key)


def _generate_candidates(
    line_keys: DataFrame, book_keys: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Return one row per line and candidate (a book or a group), with its aggregated evidence.

    A book is split out of its group for any line that matches it by ISBN or by a rarer key.
    """
    grouped_book_keys = book_keys.filter(isnotnull("crowd"))
    ungrouped_matches = inner_lookup(
        line_keys, book_keys.filter(isnull("crowd")), "clue"
    )
    direct_pairs = ungrouped_matches.select(*_MATCH_KEYS).union(ground_truth).distinct()
    pairs_to_check = semi_join(line_keys, grouped_book_keys, "clue").join(
        direct_pairs, "row_id"
    )
    split_matches = pairs_to_check.join(grouped_book_keys, ["clue", "isbn13"])
    split_counts = split_matches.groupBy("row_id", "crowd").agg(
        count_distinct("isbn13").alias("n_gone")
    )
    return (
        ungrouped_matches.unionByName(
            split_matches.drop("crowd", "crowd_size"), allowMissingColumns=True
        )
        .unionByName(
            inner_lookup(line_keys, grouped_book_keys.filter("isbn13 = crowd"), "clue")
        )
        .withColumn("kind", coalesce("kind", concat(lit("title_"), "distance")))
        .groupBy(*_MATCH_KEYS, "crowd", "crowd_size")
        .agg(
            sort_array(collect_set("kind")).alias("evidence"),
            bool_or(isnull("distance")).alias("by_asin"),
            F.min("distance").alias("distance"),
            least(zeroifnull(F.sum("asin_share")), lit(1.0)).alias("asin_share"),
            F.max("title_share").alias("title_share"),
            bool_or("main").alias("main_edition"),
        )
        .withColumn("both_agree", col("by_asin") & isnotnull("distance"))
        .join(split_counts, ["row_id", "crowd"], "left")
        .withColumn("n_books", coalesce("crowd_size", lit(1)) - zeroifnull("n_gone"))
        .filter("n_books > 0")
    )


def _build_blocking_keys(
    lines: DataFrame, feeds: FeedReader
) -> tuple[DataFrame, DataFrame]:
    """Return the blocking keys (``clue``) for the deal lines and for the books."""
    (line_asins, book_asins), (line_titles, book_titles) = run_concurrently(
        lines.sparkSession,
        lambda: _build_asin_blocking_keys(lines, feeds),
        lambda: _build_title_blocking_keys(lines, feeds),
    )
    return (
        materialize(
            line_asins.unionByName(line_titles, allowMissingColumns=True), "clues"
        ),
        materialize(
            book_asins.unionByName(book_titles, allowMissingColumns=True), "clue-owners"
        ),
    )


def _build_asin_blocking_keys(
    lines: DataFrame, feeds: FeedReader
) -> tuple[DataFrame, DataFrame]:
    """Return each line's ASINs and each ASIN's books, both keyed by ``clue``."""
    document_asins = feeds("books").select(lit("document"), "asin", "primary_isbn")
    book_asins = (
        resolve_canonical_asins(feeds)
        .select("source", "asin", "primary_isbn13")
        .union(document_asins)
    )
    book_asins = (
        book_asins.distinct()
        .toDF("source", "asin", "isbn13")
        .withColumn("weight", lit(1))
    )
    line_asins = lines.select(
        "row_id", explode(cleaned_items("asins", " ")).alias("asin")
    )
    evidence_type = concat("source", lit("_asin")).alias("kind")
    blocking_key = concat(lit("asin "), "asin").alias("clue")
    book_keys = _with_weight_shares(book_asins, "asin").select(
        blocking_key, "isbn13", "n_books", evidence_type, "asin_share"
    )
    return line_asins.select("row_id", blocking_key), book_keys


def _build_title_blocking_keys(
    lines: DataFrame, feeds: FeedReader
) -> tuple[DataFrame, DataFrame]:
    """Return each line's fuzzy-matched catalog titles and each title's books, keyed by ``clue``."""
    title = comparable_title("title").alias("title")
    isbn13 = col("primary_isbn13").alias("isbn13")
    # Deals tend to feature the main edition, which is the one that has a catalog document.
    main_editions = (
        feeds("books").selectExpr("primary_isbn AS isbn13", "true AS main").distinct()
    )
    editions = left_lookup(
        feeds("pricing"), main_editions, "isbn13", null_safe=False
    ).drop("isbn13")
    documents = feeds("books").selectExpr("title", "primary_isbn AS primary_isbn13")
    is_active = col("active") == 1
    book_titles = (
        editions.unionByName(documents, allowMissingColumns=True)
        .groupBy(title, isbn13)
        .agg(
            count_if(is_active).alias("weight"),
            bool_or(is_active & col("main")).alias("main"),
        )
    )
    books = _with_weight_shares(book_titles, "title")
    line_titles = lines.select("row_id", title.alias("probe")).filter(
        all_nonblank("probe")
    )
    fuzzy_matches = find_fuzzy_matches(
        line_titles.select("probe"), books.select("title")
    )
    blocking_key = concat(lit("title "), "title").alias("clue")
    matched_lines = inner_lookup(
        line_titles, fuzzy_matches.withColumnRenamed("candidate", "title"), "probe"
    )
    book_keys = books.select(blocking_key, "isbn13", "n_books", "title_share", "main")
    return matched_lines.select("row_id", blocking_key, "distance"), book_keys


def _with_weight_shares(books: DataFrame, key: str) -> DataFrame:
    """Add the row count per key (``n_books``) and each row's share of the key's ``weight``."""
    books = materialize(books.filter(all_nonblank(key, "isbn13")), f"{key}-books")
    totals = books.groupBy(key).agg(
        F.sum("weight").alias("total"), count("*").alias("n_books")
    )
    share = try_divide("weight", "total")
    return left_lookup(books, totals, key).withColumn(f"{key}_share", share)
