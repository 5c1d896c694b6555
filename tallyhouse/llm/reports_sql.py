"""Unoptimized DuckDB queries for the corpus reports that can be expressed in plain SQL."""

_LOWER_TEXT = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS number, doc_id, {_WORDS} AS words FROM documents
    ), items AS (
        SELECT DISTINCT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark
    ), windows AS (
        SELECT item_id, hash(words) AS wording, place, least(len(words), 10) AS width,
            array_to_string(words[place:place + 9], ' ') AS phrase
        FROM (
            SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS place
            FROM items WHERE len(words) > 0
        )
    ), phrases AS (
        SELECT number, unnest(list_transform(range(1, len(words) - width + 2), lambda i: {{
            'start': i, 'phrase': array_to_string(words[i:i + width - 1], ' ')
        }}), recursive := true)
        FROM texts, (SELECT DISTINCT width FROM windows)
    ), hits AS MATERIALIZED (
        SELECT *, start - row_number() OVER (
            PARTITION BY number, item_id, wording, start - place ORDER BY start
        ) AS run
        FROM phrases JOIN windows USING (phrase)
    ), covered AS (
        SELECT number, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
            string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
        FROM (SELECT number, item_id, unnest(range(start, start + width)) AS word FROM hits)
        GROUP BY number
    ), longest AS (
        SELECT number, max(length) AS longest_match
        FROM (
            SELECT number, count(*) + max(width) - 1 AS length
            FROM hits GROUP BY number, item_id, wording, start - place, run
        )
        GROUP BY number
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
        covered.n_hit IS NOT NULL AS contaminated, coalesce(longest_match, 0) AS longest_match
    FROM texts LEFT JOIN covered USING (number) LEFT JOIN longest USING (number)"""

DUPLICATE_GROUPS = rf"""
    WITH RECURSIVE texts AS MATERIALIZED (
        SELECT row_number() OVER () AS number, doc_id, list_distinct(list_transform(
            range(1, greatest(len(words) - 3, least(len(words), 1)) + 1),
            lambda i: array_to_string(words[i:i + 3], ' ')
        )) AS shingles
        FROM (
            SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words
            FROM documents
        )
    ), uses AS MATERIALIZED (
        SELECT number, len(shingles) AS size, unnest(shingles) AS shingle FROM texts
    ), links AS MATERIALIZED (
        SELECT a.number AS a, b.number AS b
        FROM uses a JOIN uses b USING (shingle)
        GROUP BY a.number, b.number, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ), reached(number, other_id) AS (
        SELECT number, doc_id FROM texts
        UNION
        SELECT b, other_id FROM reached JOIN links ON number = a
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id,
        doc_id IS NOT DISTINCT FROM component_id AS kept
    FROM texts
    JOIN (SELECT number, min(other_id) AS component_id FROM reached GROUP BY number) USING (number)
    """

BENCHMARK_SEARCH = f"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS number, doc_id, {_WORDS} AS terms FROM documents
    ), corpus AS (
        SELECT count(*) AS n, sum(len(terms))::BIGINT AS total FROM texts WHERE len(terms) > 0
    ), postings AS MATERIALIZED (
        SELECT number, doc_id, length, term, count(*) AS tf
        FROM (SELECT number, doc_id, len(terms) AS length, unnest(terms) AS term FROM texts)
        GROUP BY ALL
    ), weights AS (
        SELECT term, floor(1000 * ln((2 * n + 2) / (2 * count(*) + 1)))::BIGINT AS weight
        FROM postings, corpus GROUP BY term, n
    ), scores AS (
        SELECT item_id, doc_id, sum(
            weight * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * n // total)))
        )::BIGINT AS score
        FROM (SELECT DISTINCT item_id, unnest({_WORDS}) AS term FROM benchmark)
        JOIN weights USING (term) JOIN postings USING (term), corpus
        GROUP BY item_id, number, doc_id
    )
    SELECT item_id, (row_number() OVER best)::INT AS rank, doc_id, score
    FROM scores WHERE score > 0
    WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST)
    QUALIFY rank <= 50"""
