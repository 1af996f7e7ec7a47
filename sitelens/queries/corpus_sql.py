"""DuckDB reference SQL for the corpus queries, kept as simple as possible."""

# DuckDB lowercases one character at a time, so handle Unicode's two special casing rules first:
# the dotted capital I and the word-final capital sigma.
_LOWERCASE_LINE = r"""
lower(regexp_replace(replace(line, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
"""

_TOKEN_CTES = rf"""
lines AS (SELECT *, unnest(regexp_split_to_array(text, '\r?\n')) AS line FROM texts),
links AS (SELECT name, unnest(regexp_extract_all(line, '(?i)href="([^"]+)"', 1)) AS link FROM lines),
tokens AS (SELECT name, regexp_extract_all({_LOWERCASE_LINE}, '[\pL\pN_]+') AS words FROM lines),
bigrams AS (
    SELECT name, first_word || ' ' || second_word AS bigram
    FROM (SELECT name, unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
          FROM tokens WHERE len(words) > 1))
"""

PAGE_TOKENS = f"""
WITH texts AS (SELECT name, html AS text FROM web_pages WHERE ends_with(name, '.html')), {_TOKEN_CTES}
"""

LINK_COUNTS = f"{PAGE_TOKENS} SELECT link, count(*) AS n FROM links GROUP BY link"

TOP_INCOMING_LINKS = f"""
SELECT row_number() OVER (ORDER BY n DESC, link)::INT AS position, link, n
FROM ({LINK_COUNTS}) QUALIFY position <= 5
"""

TOP_LINKING_PAGES = f"""{PAGE_TOKENS}
SELECT row_number() OVER (ORDER BY count(*) DESC, name)::INT AS position, name, count(*) AS n
FROM links GROUP BY name QUALIFY position <= 5
"""

WORD_COUNTS = f"""{PAGE_TOKENS}
SELECT word, count(*) AS n, count(DISTINCT name) AS pages
FROM (SELECT name, unnest(words) AS word FROM tokens) GROUP BY word
"""

BIGRAM_COUNTS = (
    f"{PAGE_TOKENS} SELECT bigram, count(*) AS n FROM bigrams GROUP BY bigram"
)

TOP_BIGRAMS = f"""
SELECT row_number() OVER (ORDER BY n DESC, bigram)::INT AS position, bigram, n
FROM ({BIGRAM_COUNTS}) QUALIFY position <= 5
"""

DOCUMENT_TOP_BIGRAMS = f"""
WITH texts AS (SELECT coalesce(lang, '') AS name, text FROM documents), {_TOKEN_CTES}
SELECT name AS lang,
       row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, bigram)::INT AS position,
       bigram, count(*) AS n
FROM bigrams GROUP BY name, bigram QUALIFY position <= 5
"""
