"""Detect each file's licence by TF-IDF cosine similarity to templates, or inherit it from the nearest licence file.

This module uses only the DataFrame API, so no Python runs on the executors.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.reshape import union_by_name
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

MIN_SIMILARITY = 0.75
# Fraction of a template's terms a match must contain, regardless of IDF. Stops the German word "mit" from matching MIT.
MIN_TERM_SHARE = 0.65
# SPDX value for a licence that is present but could not be identified.
UNIDENTIFIED = "NOASSERTION"
MAX_TEMPLATE_CHARACTERS = 16 << 20
# Templates at least this long are treated as the full text of a long licence.
FULL_TEXT_CHARACTERS = 4000
LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser|lib))?$"
)
# English stop words, too common to filter candidates on. The list is an optimization and does not affect results.
_EVERYDAY_WORDS = (
    "a",
    "all",
    "and",
    "as",
    "by",
    "for",
    "in",
    "is",
    "it",
    "of",
    "or",
    "that",
    "the",
    "this",
    "to",
)
_TERM = r"\p{L}+|[0-9]+"
_LINE_OR_SENTENCE_END = r"[\r\n]|[.!?]\s"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add the applicable licence to each row of `files` (`path`, `text`) and drop the `text` column.

    `templates` holds (identifier, text) pairs. `license` is the matched identifier and `similarity` the cosine
    similarity of the match. `basis` says where it was found: in a `notice` in the file, in the `license_file` itself,
    or `inherited` from the licence file in the nearest enclosing directory, whose path is then in `declared_in`.
    `directory_license` is the licence the file would inherit, which allows conflicting notices to be found.

    The whole text is searched for notices: each line or sentence, each consecutive run of them that uses the template
    vocabulary, and each licence file as a whole. The strongest match is selected, and any grant takes precedence over
    "all rights reserved". An unmatched licence file is `NOASSERTION` and overrides those in parent directories. If a
    directory has several licence files, the highest similarity is used. Remaining ties go to the first identifier in
    sort order. A licence with no full-text template can closely resemble one that has such a template, so it takes
    precedence if the first line names it.

    The five output columns replace input columns of the same name and are null where no licence applies. Null and empty
    texts have no notice, and a null path inherits nothing. Every input row is returned, including duplicate paths, and
    empty input gives empty output.
    """
    is_license_file = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    # Most licence files are copies of a few long texts, so omit the path from their key to match each text only once.
    key_path = F.when(~is_license_file, F.col("path")).alias("path")
    keyed_files = files.select(
        F.struct("*").dropFields("text").alias("row"),
        F.struct(
            key_path,
            F.xxhash64("text").alias("digest"),
            is_license_file.alias("is_license_file"),
        ).alias("file"),
        F.array_join(_parent_directories(F.col("path")), "/").alias("directory"),
        "path",
        "text",
    )
    matches = materialize(_find_best_matches(keyed_files, templates, min_similarity))
    file_metadata = materialize(keyed_files.drop("text"))
    unidentified = F.struct(
        F.lit(UNIDENTIFIED).alias("license"),
        F.lit(None).cast("double").alias("similarity"),
    )
    own_license = F.coalesce(
        "match", F.when(F.col("file.is_license_file"), unidentified)
    ).withField("path", F.col("path"))
    declared = lookup_join(
        file_metadata, {"file": matches}, spread_by="path"
    ).withColumn("own", own_license)

    resolved = lookup_join(
        declared,
        {
            "directory": materialize(
                _resolve_inherited_licenses(file_metadata, declared)
            )
        },
        spread_by="file",
    )
    effective_license = F.coalesce("own", "inherited")
    basis = (
        F.when(F.col("file.is_license_file"), "license_file")
        .when(F.col("own").isNotNull(), "notice")
        .when(F.col("inherited").isNotNull(), "inherited")
    )
    license_cols = {
        "license": effective_license["license"],
        "similarity": effective_license["similarity"],
        "basis": basis,
        "declared_in": effective_license["path"],
        "directory_license": F.col("inherited.license"),
    }
    passthrough_cols = {
        name: F.col("row")[name]
        for name in file_metadata.schema["row"].dataType.names
        if name.lower() not in license_cols
    }
    return resolved.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | license_cols).items()
        )
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0)


def _parent_directories(path: Column) -> Column:
    """Return the directory components of a file path."""
    parts = F.split(path, "/")
    return F.filter(
        F.slice(parts, 1, F.size(parts) - 1), lambda name: ~name.isin("", ".")
    )


def _build_template_vectors(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]],
    unseen_idf: float,
    min_similarity: float,
) -> DataFrame:
    """Return one row per template and term, with L2-normalized TF-IDF weights. IDF counts licences, not templates.

    For prefix filtering, a template's terms are ordered with the most common words first. Up to some cutoff, they are
    too few or have too little weight to produce a match. Every match must therefore contain one of the remaining terms.
    These distinctive terms are flagged in `telling` and are uncommon in other text.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates are broadcast, and may have {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    rows = [
        {"template": index, "license": name, "text": text}
        for index, (name, text) in enumerate(templates)
    ]
    templates_df = create_literal_df(
        spark, {"template": "int", "license": "string", "text": "string"}, rows
    )
    terms = templates_df.select(
        "template", "license", F.explode(_tokenize(F.col("text"))).alias("term")
    )
    doc_frequency = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    by_template = Window.partitionBy("template")
    cumulative = by_template.orderBy(
        ~F.col("term").isin(*_EVERYDAY_WORDS), F.length("term"), "term"
    )
    max_cosine = F.sqrt(F.sum(F.col("weight") ** 2).over(cumulative))
    return (
        terms.groupBy("template", "license", "term")
        .count()
        .withColumn("idf", unseen_idf - F.log1p(doc_frequency))
        .withColumn(
            "weight", _tf_idf() / F.sqrt(F.sum(_tf_idf() ** 2).over(by_template))
        )
        .withColumn("needed", F.ceil(F.count("*").over(by_template) * MIN_TERM_SHARE))
        .withColumn(
            "telling",
            (max_cosine >= min_similarity - 1e-9)
            & (F.count("*").over(cumulative) >= F.col("needed")),
        )
        .drop("count")
    )


def _tf_idf() -> Column:
    return (1 + F.log("count")) * F.col("idf")


def _find_best_matches(
    keyed_files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best `match` for each `file` that has one.

    Full texts are matched separately from short templates. They cite each other and use many common English words, so
    a shared vocabulary would lower the weight of licence names and merge a notice with the comments around it.
    """
    unseen_idf = 1 + math.log1p(len({name for name, _ in templates}))
    short_templates = [
        (name, text) for name, text in templates if len(text) < FULL_TEXT_CHARACTERS
    ]
    full_templates = [
        (name, text) for name, text in templates if len(text) >= FULL_TEXT_CHARACTERS
    ]
    matches = [
        _match_templates(keyed_files, group, unseen_idf, min_similarity).withColumn(
            "is_full", F.lit(group is full_templates)
        )
        for group in (
            [short_templates, full_templates] if full_templates else [short_templates]
        )
    ]
    name = F.col("license")
    strength = F.col("strength")
    by_file = Window.partitionBy("file")
    is_title = (F.col("excerpt.kind") == "line") & (F.col("excerpt.number") == 0)
    title_license = F.min(F.when(is_title, F.struct(-strength, name))).over(by_file)[
        "license"
    ]
    is_variant = (
        F.bool_or("is_full").over(by_file)
        & name.eqNullSafe(title_license)
        & ~name.isin(list(dict(full_templates)))
    )
    order = [
        name == ALL_RIGHTS_RESERVED,
        F.desc("is_variant"),
        strength.desc(),
        "license",
    ]
    best_matches = first_per_key(
        union_by_name(matches).withColumn("is_variant", is_variant), ["file"], order
    )
    return best_matches.select("file", F.struct("license", "similarity").alias("match"))


def _match_templates(
    keyed_files: DataFrame,
    templates: Sequence[tuple[str, str]],
    unseen_idf: float,
    min_similarity: float,
) -> DataFrame:
    """Return all template matches for each `excerpt` of each `file`.

    An excerpt is compared with a template only if it contains one of that template's distinctive terms.
    """
    template_terms = materialize(
        _build_template_vectors(
            keyed_files.sparkSession, templates, unseen_idf, min_similarity
        )
    )
    template_metadata = template_terms.select(
        "template", "license", "needed"
    ).distinct()
    weights = F.map_from_entries(F.collect_list(F.struct("template", "weight"))).alias(
        "weights"
    )
    candidate_templates = F.collect_list(F.when(F.col("telling"), F.col("template")))
    vocabulary = template_terms.groupBy("term", "idf").agg(
        weights, candidate_templates.alias("tells_of"), F.min("needed").alias("need")
    )
    vocab_rows = vocabulary.drop("weights").collect()
    min_terms = min((row.need for row in vocab_rows), default=0)
    excerpts = _extract_excerpt_terms(
        keyed_files,
        [row.term for row in vocab_rows],
        [row.term for row in vocab_rows if row.tells_of],
        min_terms,
    )

    template = F.col("template")
    vector = F.collect_list(F.struct("weight", "weights"))
    shared_terms = F.filter("vector", lambda entry: entry.weights[template].isNotNull())
    dot_product = F.aggregate(
        shared_terms,
        F.lit(0.0),
        lambda acc, entry: acc + entry.weight * entry.weights[template],
    )
    scored = (
        excerpts.groupBy("file", "excerpt", "term")
        .count()
        .join(F.broadcast(vocabulary), "term", "left")
        .fillna(unseen_idf, "idf")
        .withColumn("weight", _tf_idf())
        .groupBy("file", "excerpt")
        .agg(
            vector.alias("vector"),
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
            F.explode(F.array_distinct(F.flatten(F.collect_list("tells_of")))).alias(
                "template"
            ),
        )
        .join(F.broadcast(template_metadata), "template")
        .withColumn("similarity", F.round(dot_product / F.col("norm"), 9))
        .filter(
            (F.size(shared_terms) >= F.col("needed"))
            & (F.col("similarity") >= min_similarity)
        )
    )
    strength = F.round(F.col("norm") * F.col("similarity") ** 2, 6)
    return scored.select(
        "file", "excerpt", "license", "similarity", strength.alias("strength")
    )


def _extract_excerpt_terms(
    keyed_files: DataFrame,
    vocabulary: list[str],
    distinctive_terms: list[str],
    min_terms: int,
) -> DataFrame:
    """Return one row per `file`, `excerpt` and `term` for the excerpts that could be a licence notice.

    All other text is filtered out during the scan. A match needs at least `min_terms` distinct `vocabulary` terms.
    """

    def build_in_predicate(words: list[str]) -> str:
        # `isin` would make a JVM call per word. Inlining is safe because terms are non-empty and alphanumeric.
        return "term -> term IN ('" + "', '".join(words) + "')"

    def build_excerpt_key(kind: str, number: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), number.alias("number"))

    terms = F.col("terms")
    is_license_file = F.col("file.is_license_file")
    lines = F.filter(
        F.transform(F.split("text", _LINE_OR_SENTENCE_END), _tokenize),
        lambda line: F.size(line) > 0,
    )
    has_distinctive_term = F.expr(
        f"exists(terms, {build_in_predicate(distinctive_terms)})"
    )
    known_terms = F.expr(f"filter(terms, {build_in_predicate(vocabulary)})")
    run_window = Window.partitionBy("file").orderBy("is_legal", "line")
    candidate_lines = (
        keyed_files.withColumn("terms", _tokenize(F.col("text")))
        .filter(
            has_distinctive_term & (F.size(F.array_distinct(known_terms)) >= min_terms)
        )
        .select("file", F.posexplode(lines).alias("line", "terms"))
        .withColumn("is_legal", 2 * F.size(known_terms) >= F.size(terms))
        .filter(F.col("is_legal") | is_license_file)
        .distinct()
        .withColumn("run", F.col("line") - F.row_number().over(run_window))
        .withColumn(
            "run_tells",
            F.bool_or(has_distinctive_term).over(
                Window.partitionBy("file", "is_legal", "run")
            ),
        )
    )
    excerpt_keys = F.array(
        F.when(has_distinctive_term, build_excerpt_key("line", F.col("line"))),
        F.when(
            F.col("is_legal") & F.col("run_tells"),
            build_excerpt_key("run", F.col("run")),
        ),
        F.when(is_license_file, build_excerpt_key("file", F.lit(0))),
    )
    excerpt_lines = candidate_lines.withColumn(
        "excerpt", F.explode(F.array_compact(excerpt_keys))
    )
    return excerpt_lines.select("file", "excerpt", F.explode(terms).alias("term"))


def _resolve_inherited_licenses(
    file_metadata: DataFrame, declared: DataFrame
) -> DataFrame:
    """Return the licence `inherited` from the nearest licence file for each `directory` at or below one."""
    license_files = declared.filter("file.is_license_file").select(
        F.col("directory").alias("ancestor"), "own"
    )
    order = [F.desc_nulls_last("own.similarity"), "own.license", "own.path"]
    directory_licenses = materialize(first_per_key(license_files, ["ancestor"], order))

    path_parts = F.array_remove(F.split("directory", "/"), "")
    depths = F.sequence(F.lit(0), F.size(path_parts))
    ancestor_paths = F.transform(
        depths, lambda depth: F.array_join(F.slice(path_parts, 1, depth), "/")
    )
    directories = file_metadata.select("directory").dropna().distinct()
    ancestors = directories.select(
        "directory", F.posexplode(ancestor_paths).alias("depth", "ancestor")
    )
    candidates = lookup_join(
        ancestors, {"ancestor": directory_licenses}, spread_by="directory", how="inner"
    )
    return candidates.groupBy("directory").agg(
        F.max_by("own", "depth").alias("inherited")
    )
