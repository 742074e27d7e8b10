-- Every scraped text with its cleaned form. DuckDB has neither HTML decoding nor NFKC, so this
-- covers numeric entities, the common named ones, and the usual compatibility characters.
WITH RECURSIVE texts(raw) AS (
    SELECT unnest([title, country]) FROM postings
    UNION SELECT unnest([title, country]) FROM rescrapes
    UNION SELECT query_text FROM search_requests
), decoded(raw, text, passes) AS (
    SELECT raw, raw, 0 FROM texts WHERE raw IS NOT NULL
    UNION ALL
    SELECT raw, coalesce(array_to_string([
        CASE
            WHEN piece LIKE '&#x%;' THEN chr(('0x' || piece[4:-2])::INT)
            WHEN piece LIKE '&#%;' THEN chr(piece[3:-2]::INT)
            ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"',
                               '&nbsp;': ' ', '&eacute;': 'é'}[piece], piece)
        END FOR piece IN regexp_extract_all(text, '&#?\w+;|&|[^&]+')], ''), ''), passes + 1
    FROM decoded WHERE passes < 2
), composed AS (
    SELECT raw, nfc_normalize(coalesce(array_to_string([
        CASE
            WHEN unicode(piece) BETWEEN unicode('！') AND unicode('～')
                THEN chr(unicode(piece) - unicode('！') + unicode('!'))
            WHEN unicode(piece) BETWEEN unicode('𝐀') AND unicode('𝐙')
                THEN chr(unicode(piece) - unicode('𝐀') + unicode('A'))
            WHEN unicode(piece) BETWEEN unicode('𝐚') AND unicode('𝐳')
                THEN chr(unicode(piece) - unicode('𝐚') + unicode('a'))
            ELSE coalesce(MAP {'ﬁ': 'fi', 'ﬂ': 'fl', '™': 'TM'}[piece], piece)
        END FOR piece IN regexp_extract_all(text, '(?s)[ -~]+|.')], ''), '')) AS text
    FROM decoded WHERE passes = 2
)
SELECT raw, trim(regexp_replace(text,
    '[\s\pZ\x0b\x1c-\x1f\x85\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{FE0F}]+',
    ' ', 'g')) AS cleaned
FROM composed
