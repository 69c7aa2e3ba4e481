"""DuckDB reference queries for the corpus reports that can be expressed in plain SQL."""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS_SQL = rf"""regexp_extract_all({_ASCII_LOWER_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
_STRIPPED_LINE_SQL = "trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))"

CLEANED_LINES = f"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, {_ASCII_LOWER_SQL.format(_STRIPPED_LINE_SQL)} AS line_key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split)
), common AS (
    SELECT line_key, true AS is_common FROM lines WHERE line_key <> '' GROUP BY 1 HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(is_common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_common IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (line_key)
GROUP BY doc_id
"""

CONVERSATION_DIGESTS = r"""
WITH given AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text,
        CASE WHEN role IN ('system', 'user', 'assistant') THEN role ELSE '(unknown)' END AS state
    FROM conversations
), numbered AS (
    SELECT *, row_number() OVER spoken AS position, lag(state, 1, '(start)') OVER spoken AS before,
        lead(state) OVER spoken IS NULL AS is_last,
        regexp_replace(replace(replace(text, '&', '&0;'), '[/ROLE]', '&10;'),
            '</?s>|\[(/?SYS|/?INST|REPLY|ROLE|SAYS)\]', '&n;', 'g') AS as_long_as_escaped
    FROM given
    WINDOW spoken AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
), turns AS (
    SELECT *, CASE WHEN role = 'assistant' THEN text ELSE '' END AS learnt,
        CASE state WHEN 'user' THEN 14 WHEN '(unknown)' THEN 20 + length(role) ELSE 12 END AS marks,
        CASE
            WHEN before || ' ' || state NOT IN
                ('(start) system', '(start) user', 'system user', 'user assistant', 'assistant user')
                THEN state || ' after ' || before
            WHEN is_last AND state <> 'assistant' THEN 'ends with ' || state
        END AS fault
    FROM numbered
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY position)) AS turns_sha256,
    sum(length(learnt))::BIGINT AS loss_chars, sha256(string_agg(learnt, '' ORDER BY position)) AS loss_sha256,
    (3 + sum(marks + length(as_long_as_escaped)))::BIGINT AS formatted_chars,
    arg_min(fault, position) AS error
FROM turns
GROUP BY conv_id
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), windows AS (
    SELECT DISTINCT item_id, words[start : start + 9] AS phrase
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start
        FROM (SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_WORDS_SQL} AS words FROM benchmark)
    )
    WHERE len(words) > 0
), runs AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - size + 1)) AS start,
        unnest([words[first : first + size - 1] FOR first IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT len(phrase) AS size FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(phrase))) AS position FROM runs JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(position) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

DOCUMENT_QUALITY = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, nullif(lower(trim(source)), '') AS host, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row, unnest(range(len(words) - 2)) AS start,
        unnest(words[:-3]) || ' ' || unnest(words[2:-2]) || ' ' || unnest(words[3:]) AS three
    FROM split
    WHERE len(words) >= 3
), repeats AS (
    SELECT row, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row, three) > 1), range(3) AS steps (step)
    GROUP BY row
), signals AS (
    SELECT row, doc_id, host, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (row)
), checks AS (
    SELECT row, host, unnest(range(5)) AS rule_no,
        unnest(['short', 'repetitive', 'symbols', 'duplicate_lines', 'word_length']) AS rule,
        unnest([n_words < 50, 2 * n_repeat_words > n_words, 10 * n_symbols > n_words, 10 * n_dup_lines > 3 * n_lines,
            word_chars < 3 * n_words OR word_chars > 10 * n_words]) AS fails
    FROM signals
), hosts AS (
    SELECT host, rule, count(*) AS documents, avg(fails::INTEGER) AS rate
    FROM checks
    WHERE host IS NOT NULL
    GROUP BY host, rule
), priors AS (
    SELECT rule, avg(rate) AS mean, avg(1 / documents) AS noise,
        (var_samp(rate) / nullif(mean * (1 - mean), 0) - noise) / nullif(1 - noise, 0) AS correlation,
        CASE WHEN correlation > 0 THEN least(greatest(1 / correlation - 1, 2), 1000) ELSE 1000 END AS weight
    FROM hosts
    GROUP BY rule
), verdicts AS (
    SELECT host, rule,
        (rate * documents + mean * weight) / (documents + weight) > if(rule = 'short', 0.9, 0.5) AS is_fault
    FROM hosts JOIN priors USING (rule)
), judged AS (
    SELECT row, bool_or(fails AND rule_no < 2) AS base_failed,
        coalesce(string_agg(rule, ',' ORDER BY rule_no) FILTER (fails), '') AS failed_rules,
        coalesce(string_agg(rule, ',' ORDER BY rule_no) FILTER (is_fault), '') AS host_faults
    FROM checks LEFT JOIN verdicts USING (host, rule)
    GROUP BY row
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND host_faults = '' AS kept, failed_rules, host_faults
FROM signals JOIN judged USING (row)
"""
