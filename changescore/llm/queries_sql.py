"""Brute-force reference implementations of the corpus queries expressible in plain DuckDB SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"


def _window_ctes_sql(window: int) -> str:
    """Build the CTEs `split` (each document's words) and `windows` (n-grams of `window` words)."""
    return f"""
        split AS (
            SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format(text="text")} AS words
            FROM documents
        ),
        windows AS (
            SELECT
                doc_id,
                unnest(starts) AS start,
                unnest([array_to_string(words[i : i + {window - 1}], ' ') FOR i IN starts])
                    AS content
            FROM (SELECT *, range(1, len(words) - {window - 2}) AS starts FROM split)
        )
    """


WORDS_LEFT_BY_REPEATED_PASSAGES = f"""
    WITH {_window_ctes_sql(35)},
    repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
    covered AS (SELECT doc_id, unnest(range(start, start + 35)) AS place FROM repeated),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remains
        FROM placed ANTI JOIN covered USING (doc_id, place)
        GROUP BY doc_id
    )
    SELECT
        doc_id,
        len(words) AS n_words,
        len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(remains, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)
"""

QUALITY_MEASURES_AND_VERDICTS = rf"""
    WITH {_window_ctes_sql(5)},
    repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS n_covered
        FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated)
        GROUP BY doc_id
    ),
    measured AS (
        SELECT
            doc_id,
            [line FOR line IN string_split(text, chr(10)) IF len({_WORDS.format(text="line")}) > 0]
                AS lines,
            len(words) AS n_words,
            length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
            len(regexp_extract_all(text, '\p{{Lu}}')) AS n_capitals,
            len(regexp_extract_all(text, '[^\p{{L}}\p{{M}}\x20\x09-\x0D]')) AS n_non_letters,
            coalesce(n_covered, 0) AS n_repeat_words
        FROM split LEFT JOIN covered USING (doc_id)
    )
    SELECT
        doc_id,
        n_words,
        word_chars,
        n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        NOT base_failed
            AND word_chars BETWEEN 2 * n_words AND 20 * n_words
            AND 100 * n_symbols <= 25 * n_words
            AND 100 * n_dup_lines <= 50 * len(lines)
            AND 100 * n_capitals <= 50 * word_chars
            AND 100 * n_non_letters <= 60 * word_chars AS kept
    FROM measured
"""
