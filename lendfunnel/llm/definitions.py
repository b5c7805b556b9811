"""What some corpus queries return, in plain SQL of DuckDB's dialect. Tests hold them to it."""

# All columns but the formatted length, straight from the input.
CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
           string_agg(IF(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS trained
    FROM turns
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256,
       length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM joined
"""

FILTER_AUDIT = r"""
WITH split AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           concat(
               IF(len(words) < 50, 'A', ''),
               IF(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
               IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
               IF(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
           ) AS failed
    FROM split
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order,
           unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
), outcomes AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT fails AND NOT gone) AS kept,
           count(*) FILTER (fails AND NOT gone) AS removed,
           count(*) FILTER (fails AND gone) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM outcomes
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""

LEXICAL_RANKING = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT true, item_id, text FROM benchmark
), uses AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY id) AS terms,
           count(*) OVER (PARTITION BY term) AS df
    FROM uses
    WHERE NOT is_item
    GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS all_documents, sum(tf) AS all_terms FROM postings
), scored AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * terms * all_documents // all_terms)))
    )::BIGINT AS score
    FROM uses JOIN postings USING (term), corpus
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 20
"""
