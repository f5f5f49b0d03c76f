-- Word-list scores of each distinct English (id, text).
WITH lex AS (
  SELECT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS w,
         bool_or(polarity = 'positive') AS pos, bool_or(polarity = 'negative') AS neg
  FROM sentiment_lexicon GROUP BY 1
), t AS (
  SELECT DISTINCT id, text FROM posts WHERE lang = 'en' AND text IS NOT NULL
), words AS (
  SELECT id, text, lower(replace(x, 'İ', 'i' || chr(775))) AS word
  FROM (SELECT id, text, unnest(regexp_extract_all(text, '\p{L}+')) AS x FROM t)
), hits AS (
  SELECT words.id, words.text, count(*) FILTER (WHERE lex.pos) AS p, count(*) FILTER (WHERE lex.neg) AS n
  FROM words JOIN lex ON words.word = lex.w GROUP BY 1, 2
), scores AS (
  SELECT t.id, t.text, CAST(coalesce(p, 0) AS INTEGER) AS positive_words,
         CAST(coalesce(n, 0) AS INTEGER) AS negative_words,
         CASE WHEN coalesce(n, 0) > coalesce(p, 0) THEN 0 ELSE 4 END AS class,
         CASE WHEN coalesce(n, 0) > coalesce(p, 0) THEN 'negative' ELSE 'positive' END AS label
  FROM t LEFT JOIN hits ON t.id = hits.id AND t.text = hits.text
)
SELECT * FROM scores
