"""DuckDB equivalents of the text queries over a ``documents`` view, limited to the columns expressible in SQL."""

TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place
    FROM (SELECT doc_id, unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three,
                 generate_subscripts(words, 1) AS place FROM texts)
    WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, one, two, three) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS covered FROM windows) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

# The word budget per unit of weight is the maximum over all candidate sets of capped sources.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), guesses AS (
    SELECT (3 * sum(source_size) OVER open - 2 * sum(source_size) OVER ()) / sum(weight) OVER open AS per_weight
    FROM sources WINDOW open AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(per_weight) FROM guesses)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

TEXT_SIZES_SQL = "SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents"

TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS piece
    FROM documents
), onward AS (
    SELECT lang, unnest([piece[place:place + 3] FOR place IN range(1, len(piece) + 1)]) AS run FROM pieces
), counts AS (
    SELECT lang, run[:size] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(run) + 1)) AS size FROM onward) GROUP BY ALL HAVING f >= 30
), inside AS (
    SELECT lang, words[low:high] AS words, max(f) AS around
    FROM counts, range(1, 4) lows(low), range(2, 5) highs(high)
    WHERE low < high AND high <= len(words) AND high - low + 1 < len(words) GROUP BY 1, 2
), scored AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l, rest.f AS r,
           CAST(2000000::HUGEINT * a // (l + r) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts LEFT JOIN inside USING (lang, words)) whole
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    WHERE 100 * coalesce(around, 0) < 80 * whole.f
    QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM onward GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
