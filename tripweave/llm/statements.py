"""What some of the jobs return, as DuckDB queries over the input tables, written for clarity rather than speed."""

REPEATED_WORDS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS content
    FROM words
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM (SELECT *, len(content) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS holder
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < holder, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', holder, NULL) AS refers_to
FROM payloads
"""

BEST_MATCHES_SQL = r"""
WITH terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), postings AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY doc_id) AS n
    FROM terms WHERE doc_id IS NOT NULL GROUP BY doc_id, term
), totals AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_documents // n_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM terms WHERE item_id IS NOT NULL) JOIN postings USING (term), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
"""

WORD_OCCURRENCES_SQL = """
SELECT doc_id, translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents)
"""

# ``{occurrences}`` stands for a query with a row per ``word``. Near words meet when a letter is left out of them.
SPELLING_GROUPS_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM ({occurrences}) WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
), gaps AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS shorter
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), pairs AS (
    SELECT one.word, other.word AS near FROM gaps one JOIN gaps other USING (place, shorter) WHERE one.word <> near
    UNION SELECT word, shorter FROM gaps
    UNION SELECT shorter, word FROM gaps
), formed AS (
    SELECT own.word, own.n, count(other.n) AS n_near, if(max(other.n) >= 10 * own.n, max(other.n), NULL) AS form_n,
           first(near ORDER BY other.n DESC, near) FILTER (other.n >= 10 * own.n) AS form
    FROM words own LEFT JOIN pairs USING (word) LEFT JOIN words other ON other.word = near
    GROUP BY own.word, own.n
), chains AS (
    SELECT word, word AS root, form AS next FROM formed
    UNION ALL SELECT chains.word, next, form FROM chains JOIN formed ON formed.word = next
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN chains USING (word) WHERE next IS NULL
"""

SPELLING_VARIANTS_SQL = SPELLING_GROUPS_SQL.format(occurrences=WORD_OCCURRENCES_SQL)
