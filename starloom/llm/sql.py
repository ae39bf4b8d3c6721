"""DuckDB reference queries that give tests the expected results of the corpus jobs expressible in SQL."""


def _words(pattern: str) -> str:
    """Build a SQL expression that lowercases A-Z in ``text`` and extracts all matches of ``pattern``."""
    lowered = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"regexp_extract_all({lowered}, '{pattern}')"


_WORDS_EXPR = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_TOKENS_EXPR = _words(r"[^\x20\x09-\x0D]+")

EXACT_DUPLICATES_SQL = r"""
    SELECT doc_id, first(doc_id) OVER (copies ORDER BY n_chars DESC, doc_id) AS keep_id,
        count(*) OVER copies AS group_size, doc_id = keep_id AS kept, text_sha256
    FROM (
        SELECT doc_id, length(coalesce(text, '')) AS n_chars,
            sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
        FROM documents)
    WINDOW copies AS (PARTITION BY text_sha256)"""

_NGRAM_POSITIONS_EXPR = "range(1, len(words) - size + 2)"
_NGRAMS_EXPR = (
    f"[array_to_string(words[i:i + size - 1], ' ') FOR i IN {_NGRAM_POSITIONS_EXPR}]"
)

BENCHMARK_OVERLAP_SQL = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_WORDS_EXPR} AS words, least(len(words), 13) AS size FROM benchmark),
    windows AS (SELECT item, size, unnest({_NGRAMS_EXPR}) AS phrase FROM items WHERE size > 0),
    stretches AS (
        SELECT doc_id, unnest({_NGRAM_POSITIONS_EXPR}) AS place, unnest({_NGRAMS_EXPR}) AS phrase
        FROM texts, (SELECT DISTINCT size FROM windows)),
    covered AS (
        SELECT doc_id, item, unnest(range(place, place + size)) AS word FROM stretches JOIN windows USING (phrase)),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS found
        FROM covered GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
        sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)"""

LITERAL_NOTICES_SQL = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
    places AS (
        SELECT doc_id, unnest(range(len(words))) AS word, unnest([CASE
            WHEN words[i + 1:i + 2] = ['cc', 'by'] THEN 'cc-by'
            WHEN words[i + 1:i + 3] = ['general', 'public', 'license'] THEN 'gpl'
            WHEN words[i + 1:i + 3] = ['all', 'rights', 'reserved'] THEN 'reserved'
        END FOR i IN range(len(words))]) AS label
        FROM texts)
    SELECT doc_id, any_value(n) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM (SELECT doc_id, len(words) AS n FROM texts) LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
    GROUP BY doc_id"""
"""Reference query for the ``license_scan`` columns that do not depend on fuzzy matching."""

UNIGRAM_SCORES_SQL = f"""
    WITH tokens AS (
        SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out, unnest(list_append({_TOKENS_EXPR}, ' ')) AS token
        FROM documents),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
        sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""
"""Reference query for the exact ``bloom_lm_scores`` columns. Needs a ``held_out_ids`` table, as DuckDB lacks CRC-32."""
