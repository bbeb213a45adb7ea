"""Brute-force DuckDB reference queries used to validate some of the corpus queries in tests."""

_COMPONENTS_CTE = """
    reachable(id, other) AS (
        SELECT id, id FROM items
        UNION
        SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
    ),
    components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id)
"""

EMBEDDING_DEDUP = f"""
    WITH RECURSIVE
    items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
    usable AS (
        SELECT * FROM items
        WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
    ),
    links AS (
        SELECT a.id, b.id AS other
        FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
        WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
    ),
    {_COMPONENTS_CTE}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
           component_id, id = component_id AS kept
    FROM components
"""

MINHASH_DEDUP = rf"""
    WITH RECURSIVE
    worded AS (
        SELECT doc_id AS id,
               regexp_extract_all(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x20\x09-\x0D]+'
               ) AS words
        FROM documents
    ),
    placed AS (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM worded),
    shingles AS (
        SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER text_order, lead(word, 2) OVER text_order) AS shingle
        FROM placed
        WINDOW text_order AS (PARTITION BY id ORDER BY place)
        QUALIFY place <= greatest(n - 2, 1)
    ),
    items AS (SELECT id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (id) GROUP BY id),
    sized AS (SELECT * FROM shingles JOIN items USING (id)),
    links AS (
        SELECT a.id, b.id AS other
        FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.id <> b.id
        GROUP BY a.id, b.id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
    ),
    {_COMPONENTS_CTE}
    SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept FROM items JOIN components USING (id)
"""

HOST_QUALITY = r"""
    WITH
    texts AS (
        SELECT doc_id, nullif(lower(source), '') AS host, coalesce(text, '') AS text,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(coalesce(text, ''), chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER text_order || ' ' || lead(word, 2) OVER text_order AS three
        FROM placed WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
    ),
    marked AS (SELECT doc_id, place, count(three) OVER (PARTITION BY doc_id, three) > 1 AS repeats FROM windows),
    covered AS (
        SELECT doc_id, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS is_covered
        FROM marked
    ),
    measured AS (
        SELECT doc_id, host, len(words) AS n_words,
               length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               (SELECT count(*) FROM covered WHERE covered.doc_id = texts.doc_id AND is_covered) AS n_repeat_words
        FROM texts
    ),
    judged AS (
        SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
               base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 5 * n_words
                   OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS failed
        FROM measured
    ),
    hosts AS (
        SELECT host, count(*) AS n, count(*) FILTER (failed) AS k FROM judged WHERE host IS NOT NULL GROUP BY host
    ),
    prior AS (
        SELECT avg(k / n) AS mean, (var_samp(k / n) / (mean * (1 - mean)) - avg(1 / n)) / (1 - avg(1 / n)) AS rho,
               CASE WHEN isfinite(rho) AND rho > 0 THEN least(greatest(1 / rho - 1, 2), 1000) ELSE 1000 END AS strength
        FROM hosts
    ),
    rates AS (SELECT host, (k + mean * strength) / (n + strength) AS rate FROM hosts, prior)
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
           NOT base_failed AND coalesce(rate <= 0.5, true) AS kept,
           host, rate AS host_failure_rate, coalesce(rate > 0.5, false) AS host_blocked
    FROM judged LEFT JOIN rates USING (host)
"""

_TERMS = r"""
    unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    ))
"""

LEXICAL_SEARCH = f"""
    WITH
    postings AS (
        SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL
    ),
    lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
    corpus AS (SELECT count(*) AS n_docs, sum(n) AS n_terms FROM lengths),
    norms AS (SELECT doc_id, 100 - 25 + (25 * n * n_docs) // n_terms AS m FROM lengths, corpus),
    weights AS (
        SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
        FROM postings, corpus GROUP BY term, n_docs
    ),
    scores AS (
        SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
        FROM (SELECT item_id, {_TERMS} AS term FROM benchmark)
        JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
        GROUP BY item_id, doc_id
    )
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
