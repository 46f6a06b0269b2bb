-- The spelling variants among a table of occurrences, one row for each word of a text.
WITH RECURSIVE vocabulary AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 7
    GROUP BY word HAVING n >= 2
), gaps AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS shortened
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM vocabulary)
), near AS (
    SELECT one.word, other.word AS neighbour
    FROM gaps AS one JOIN gaps AS other USING (place, shortened) WHERE one.word <> other.word
    UNION SELECT word, shortened FROM gaps
    UNION SELECT shortened, word FROM gaps
), best AS (
    SELECT near.word, count(*) AS n_near, max(n) AS best_n,
           first(neighbour ORDER BY n DESC, neighbour) AS best
    FROM near JOIN vocabulary ON vocabulary.word = neighbour
    GROUP BY near.word
), formed AS (
    SELECT word, if(best_n >= 10 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 10 * n, best_n, NULL) AS form_n
    FROM vocabulary LEFT JOIN best USING (word)
), rooted AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL SELECT formed.word, root FROM formed JOIN rooted ON form = rooted.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
