"""Simple DuckDB SQL reference implementations of some of the corpus jobs."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_COPY_GROUPS = f"""
    WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
        FROM placed
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)
        QUALIFY count(*) OVER five = 5 OR place = 1),
    held AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.doc_id AS a, b.doc_id AS b
        FROM held a JOIN held b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, b FROM reached JOIN links ON other = a)
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
           count(*) AS component_size
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM held) USING (doc_id)
    GROUP BY doc_id"""

# Returns every column of the passage_removals job except removed_spans.
WORDS_LEFT_BY_PASSAGE_REMOVAL = f"""
    WITH split AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    runs AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER twenty AS run
        FROM placed
        WINDOW twenty AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)
        QUALIFY count(*) OVER twenty = 20),
    repeats AS (
        SELECT doc_id, place FROM runs
        QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1),
    covered AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM placed ANTI JOIN covered USING (doc_id, place)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(kept.text, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""
