"""Queries that run the corpus operators with production parameters on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import DataFrame, SparkSession

from placewright.frames import project
from placewright.llm import bpe
from placewright.llm.decontamination import flag_contamination
from placewright.llm.jaccard import group_near_duplicates
from placewright.llm.language_model import fit_language_model, score_fluency
from placewright.llm.line_dedup import drop_repeated_lines
from placewright.llm.neighbours import nearest_neighbours
from placewright.llm.quality import fit_quality_model, score_quality
from placewright.llm.sharding import assign_shards
from placewright.llm.toxicity import fit_severity_model, score_toxicity
from placewright.llm.url_filter import Rule, classify_urls

_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"

URL_RULES = (
    Rule("org", "/", blocked=False),
    Rule("example.org", "/es/", blocked=True),
    Rule("example.org", "/en/1", blocked=True),
    Rule("com", "/fr/", blocked=False),
    Rule("com", "/de/", blocked=True),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table in the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of ``labels`` as ``label``, excluding the third of ids held out for testing."""
    return project(
        read_table(spark, data_dir, "labels").filter(f"NOT {_IS_HELD_OUT}"),
        "doc_id",
        label=column,
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-token byte-level vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.Vocabulary.read(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 of its deduplicated text."""
    deduplicated = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return project(
        deduplicated,
        "doc_id",
        "n_lines",
        "n_dropped",
        kept_sha256="sha2(coalesce(text, ''), 256)",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    return project(
        bpe.round_trip(
            read_table(spark, data_dir, "documents"),
            load_default_vocabulary(),
            packed=True,
        ),
        "doc_id",
        n_tokens="octet_length(token_ids) DIV 4",
        ids_sha256="sha2(token_ids, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    return score_quality(docs, model).selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and expected severity on the scale of ``labels.toxic``."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_severity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    return project(
        score_toxicity(docs, model),
        "doc_id",
        "toxic",
        "severity",
        "p_toxic",
        held_out=_IS_HELD_OUT,
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 size-balanced shards, and its text checksum.

    ``law`` names the balancing metric. Shard boundaries are recomputed whenever the shard count
    changes, so ``grown_shard`` is always null.
    """
    return assign_shards(
        read_table(spark, data_dir, "documents"), shards=16
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a language model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_fluency(docs, fit_language_model(docs))
    return scored.select(
        "doc_id", "n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the ids of the ``benchmark`` questions it contains."""
    flagged = flag_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return flagged.select(
        "doc_id", "contaminated", "item_ids", "matched_words", "reparameterised"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, percent=90
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with ``URL_RULES``, falling back to a model trained on their verdicts."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "p_block")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


# DuckDB reference queries for validating the Spark code, covering the logic that SQL can express.

DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
),
shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (
    SELECT *, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split),
held AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM numbered
    WINDOW onward AS (PARTITION BY doc_id ORDER BY n)
    QUALIFY n = 1 OR lead(word, 2) OVER onward IS NOT NULL
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN held USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM held a JOIN held b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * common >= 90 * (a.size + b.size - common)
),
reached AS (
    SELECT doc_id, doc_id AS one FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, size AS n_shingles, min(one) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

# The verdict is null for URLs that match no rule and fall back to the model.
URL_RULE_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
located AS (
    SELECT page_id,
        split_part(split_part(IF(url LIKE '%://%', url[strpos(url, '://') + 3:], ''), '#', 1), '?', 1) AS rest
    FROM pages
),
parsed AS (
    SELECT page_id,
        translate(split_part(rest, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS host,
        rest[length(host) + 1:] AS path
    FROM located
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parsed
LEFT JOIN rules ON (host = rule_host OR suffix(host, '.' || rule_host)) AND prefix(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
