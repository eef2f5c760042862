"""DuckDB reference queries for the ``llm.queries`` results that can be expressed directly in SQL."""

REPEATED_WINDOW_REMOVAL = r"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS content FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
    firsts AS (SELECT content, min(doc_id) AS first_id FROM windows GROUP BY content),
    judged AS (
        SELECT doc_id, word, place,
               bool_or(coalesce(first_id < doc_id, false))
                   OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
        FROM windows LEFT JOIN firsts USING (content))
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

ARCHIVE_ROUND_TRIP = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    referring AS (
        SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS other
        FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(other IS NULL, 'response', 'revisit') AS record_type, other AS refers_to
    FROM referring"""
