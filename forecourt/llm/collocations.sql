WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                        'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start
          FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS size FROM pieces))
    GROUP BY ALL HAVING f >= 100),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * c.f * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM frequent) c
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:cut]
    JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[cut + 1:]
    JOIN totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored s
WHERE NOT EXISTS (FROM scored longer
                  WHERE longer.lang = s.lang AND longer.phrase <> s.phrase AND longer.a >= s.a
                    AND contains(' ' || longer.phrase || ' ', ' ' || s.phrase || ' '))
QUALIFY rank <= 2000
