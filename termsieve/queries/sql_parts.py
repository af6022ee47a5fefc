"""Shared common table expressions (CTEs) used to build the queries' SQL statements."""

from __future__ import annotations

from termsieve.functions.text import DELIMITERS

_WHITE_SPACE = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
_PUNCTUATION = "".join("\\" + char if char.isascii() else char for char in DELIMITERS)
SEPARATORS = (_WHITE_SPACE + r"\p{Nd}" + _PUNCTUATION).replace("'", "''")

# DuckDB supports lowercasing but not case folding. The two differ for characters that fold to
# multiple characters and for lowercase letters that fold to another letter, all in these ranges.
_CASEFOLD_RANGES = (
    (0x80, 0x590),
    (0x13A0, 0x1400),
    (0x1C80, 0x2000),
    (0xAB70, 0xABC0),
    (0xFB00, 0xFB18),
)
_CASEFOLD_CHARACTERS = [
    chr(code) for block in _CASEFOLD_RANGES for code in range(*block)
]
_CASEFOLD_EXPANSIONS = [
    [char, char.casefold()] for char in _CASEFOLD_CHARACTERS if len(char.casefold()) > 1
]
_CASEFOLD_VARIANTS = "".join(
    c for c in _CASEFOLD_CHARACTERS if c.lower() == c != c.casefold() == c.casefold()[0]
)


def strip_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^[{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+$', '', 'g')"


def folded(expr: str) -> str:
    """Return SQL that applies full case folding to ``expr``, treating null as an empty string."""
    replace_lambda = "lambda t, e: replace(t, e[1], e[2])"
    expanded = (
        f"list_reduce({_CASEFOLD_EXPANSIONS}, {replace_lambda}, coalesce({expr}, ''))"
    )
    return f"translate(lower({expanded}), '{_CASEFOLD_VARIANTS}', '{_CASEFOLD_VARIANTS.casefold()}')"


_CHI2_DETERMINANT = "(n_docs::HUGEINT * n_tc - n_t::HUGEINT * n_c)::DOUBLE"
_CHI2_DENOMINATOR = "(n_t::DOUBLE * (n_docs - n_t)) * (n_c::DOUBLE * (n_docs - n_c))"
CHI2 = f"n_docs * ({_CHI2_DETERMINANT} * {_CHI2_DETERMINANT}) / ({_CHI2_DENOMINATOR})"

STOPWORD_LISTS = f"""
lists AS MATERIALIZED (
    SELECT DISTINCT list_name, {folded(strip_sql("raw_line"))} AS word
    FROM stopword_lines WHERE word <> ''
)"""

_STANDARD_STOPWORDS = (
    "(SELECT coalesce(list(word), []) FROM lists WHERE list_name = 'standard')"
)


def preprocessing_ctes(
    source: str,
    cte_name: str = "corpus",
    default_category: str = "Unknown",
    stopwords: str = _STANDARD_STOPWORDS,
) -> str:
    """Build a CTE that normalizes the category and adds folded text, tokens, words and terms."""
    return f"""
{cte_name} AS MATERIALIZED (
    SELECT *,
        list_filter(tokens, lambda t, i: length(t) > 1 AND list_position(tokens, t) = i) AS words,
        list_filter(words, lambda t: NOT list_contains(stopwords, t)) AS terms
    FROM (
        SELECT *, regexp_extract_all(folded_text, '[^{SEPARATORS}]+') AS tokens
        FROM (
            SELECT * REPLACE (coalesce({strip_sql("category")}, '{default_category}') AS category),
                {folded("review_text")} AS folded_text, {stopwords} AS stopwords
            FROM {source}
        )
    )
)"""


def selection_ctes(source_query: str, k: str = "75") -> str:
    """Build the CTEs that count, score and select terms into one ``dictionary`` per ``part``.

    ``source_query`` must return ``part``, ``category`` and ``terms``.
    """
    return f"""
members AS MATERIALIZED ({source_query}),
sizes AS (
    SELECT part, category, count(*) AS n_c, (sum(n_c) OVER (PARTITION BY part))::BIGINT AS n_docs
    FROM members GROUP BY part, category
),
pairs AS (
    SELECT part, category, term, count(*) AS n_tc,
        (sum(n_tc) OVER (PARTITION BY part, term))::BIGINT AS n_t
    FROM (SELECT part, category, unnest(terms) AS term FROM members) GROUP BY part, category, term
),
counted AS (SELECT * FROM pairs JOIN sizes USING (part, category)),
scores AS (SELECT *, {CHI2} AS chi2 FROM counted WHERE n_t < n_docs AND n_c < n_docs),
selection AS (SELECT *, {rank_sql("part, category")} FROM scores QUALIFY rank <= {k}),
dictionary AS (
    SELECT part, term, n_t, n_docs, count(*) AS n_categories,
        (row_number() OVER (PARTITION BY part ORDER BY term) - 1)::INTEGER AS term_index
    FROM selection GROUP BY part, term, n_t, n_docs
)"""


def rank_sql(partition_by: str) -> str:
    """Return SQL for ``rank`` within each partition, by descending score and then by term."""
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY chi2 DESC, term))::INTEGER AS rank"


def count_table_sql(corpus: str) -> str:
    """Build a query for the term-category (TC), term (T), category (C) and corpus (N) counts."""
    term_rows = f"(SELECT category, unnest(terms) AS term FROM {corpus})"
    return f"""
SELECT 'TC' AS kind, category, term, count(*) AS n FROM {term_rows} GROUP BY category, term
UNION ALL SELECT 'T', NULL, term, count(*) FROM {term_rows} GROUP BY term
UNION ALL SELECT 'C', category, NULL, count(*) FROM {corpus} GROUP BY category
UNION ALL SELECT 'N', NULL, NULL, count(*) FROM {corpus} HAVING count(*) > 0"""


def json_field_sql(key: str) -> str:
    """Return SQL that reads a ``checked`` line's field as JSON, using the last duplicate key."""
    return f"list_extract(list_filter(entries, lambda e: e.key = '{key}'), -1).value"


# DuckDB's parser also accepts trailing commas and other spellings of NaN and Infinity.
VALIDATED_LINES = rf"""
screened AS MATERIALIZED (
    SELECT *, regexp_replace(line, '"([^"\\]|\\.)*"|NaN|Infinity', '""', 'g') AS skeleton,
        CASE
            WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN NOT regexp_matches(line, '^[ \t]*\{{') THEN 'not_object'
            WHEN NOT json_valid(line) OR regexp_matches(skeleton, '(?i),\s*[\]}}]|inf|nan')
                THEN 'malformed'
            WHEN NOT contains(line, ':') THEN 'empty_object'
            ELSE 'valid'
        END AS verdict
    FROM (SELECT *, ltrim(raw_line, chr(65279)) AS line FROM review_lines)
),
opened AS (
    SELECT line_id, list({{key: e.key, value: e.value}} ORDER BY e.id) AS entries
    FROM screened, json_each(if(verdict = 'valid', line, '{{}}')) AS e GROUP BY line_id
),
checked AS (
    SELECT *, {json_field_sql("category")} ->> '$' AS category,
        {json_field_sql("reviewText")} ->> '$' AS review_text
    FROM screened LEFT JOIN opened USING (line_id)
),
valid AS (SELECT * FROM checked WHERE verdict = 'valid')"""

CLEANED_COUNTS = """
usable AS (
    SELECT batch_id, kind, if(contains(kind, 'C'), s.category, NULL) AS category,
        if(contains(kind, 'T'), s.term, NULL) AS term, n
    FROM saved_counts AS s
    WHERE kind = 'N' OR kind = 'C' AND s.category IS NOT NULL OR kind = 'T' AND s.term IS NOT NULL
        OR kind = 'TC' AND s.category IS NOT NULL AND s.term IS NOT NULL
)"""

EDITED_REVIEWS = """
winners AS (
    SELECT * FROM review_edits
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
edited AS (
    SELECT review_id, category, review_text, edit_id FROM winners WHERE NOT is_delete
    UNION ALL
    SELECT review_id, category, review_text, NULL FROM reviews ANTI JOIN winners USING (review_id)
)"""

CORPUS = f"{STOPWORD_LISTS}, {preprocessing_ctes('reviews')}"
LINE_CORPUS = f"{STOPWORD_LISTS}, {VALIDATED_LINES}, {preprocessing_ctes('valid')}"
SELECTION = f"""{CORPUS}, {selection_ctes("SELECT 0 AS part, category, terms FROM corpus")},
uses AS (
    SELECT review_id, category, product_id, reviewer_id, reviewed_at, unnest(terms) AS term
    FROM corpus
)"""

FULL_GRID = f"""{SELECTION},
grid AS (
    SELECT category, term, coalesce(n_tc, 0) AS n_tc, vocabulary.n_t, n_c, n_docs
    FROM sizes JOIN (SELECT DISTINCT part, term, n_t FROM pairs) AS vocabulary USING (part)
    LEFT JOIN pairs USING (category, term)
)"""

OVERALL_SCORES = f"""{FULL_GRID},
overall AS (
    SELECT term, n_t, n_docs, sum((n_tc - n_c * p) ** 2 / (n_c * p * (1 - p))) AS chi2
    FROM (SELECT *, n_t / n_docs AS p FROM grid) GROUP BY term, n_t, n_docs
)"""

REPORT_LINES = """
lines AS (
    SELECT category, string_agg(term, ' ' ORDER BY rank) AS terms, max(chi2) AS best_chi2,
        category || ' ' || string_agg(term || ':' || chi2, ' ' ORDER BY rank) AS report_line
    FROM selection GROUP BY category
    UNION ALL
    SELECT NULL, coalesce(string_agg(DISTINCT term, ' ' ORDER BY term), '') AS terms, NULL, terms
    FROM selection
),
report AS (
    SELECT (row_number() OVER (ORDER BY category NULLS LAST))::INTEGER AS line_no, * FROM lines
)"""

IS_LABELLED = "category NOT IN ('Unknown', '')"

NAIVE_BAYES = """
model AS MATERIALIZED (
    SELECT part, category, term, ln(n_c / sizes.n_docs) AS log_prior, coalesce(n_tc, 0) + 1 AS n,
        ln(n / sum(n) OVER (PARTITION BY part, category)) AS log_likelihood
    FROM sizes JOIN dictionary USING (part) LEFT JOIN pairs USING (part, category, term)
)"""

FULL_MODEL = f"""{CORPUS},
{selection_ctes(f"SELECT 0 AS part, category, terms FROM corpus WHERE {IS_LABELLED}")}, {NAIVE_BAYES}"""


def prediction_ctes(source_query: str) -> str:
    """Build the CTEs that apply ``model`` to produce ``predictions``.

    ``source_query`` must return ``part``, ``id``, ``category`` and ``terms``.
    """
    return f"""
cases AS MATERIALIZED ({source_query}),
evidence AS (
    SELECT part, id, category, sum(log_likelihood) AS total, count(*) AS n_known
    FROM (SELECT part, id, unnest(terms) AS term FROM cases) JOIN model USING (part, term)
    GROUP BY part, id, category
),
rated AS (
    SELECT part, id, category, n_known, log_prior + coalesce(total, 0) AS score,
        score - max(score) OVER (PARTITION BY part, id) AS gap
    FROM (SELECT part, id FROM cases)
    JOIN (SELECT DISTINCT part, category, log_prior FROM model) USING (part)
    LEFT JOIN evidence USING (part, id, category)
),
predictions AS (
    SELECT part, id, cases.category, min(rated.category) FILTER (gap >= -1e-9) AS predicted,
        arg_min(exp(gap), rated.category) FILTER (gap >= -1e-9) / sum(exp(gap)) AS probability,
        coalesce(max(n_known), 0)::INTEGER AS n_known
    FROM cases LEFT JOIN rated USING (part, id) GROUP BY part, id, cases.category
)"""
