-- uses: teaching_edges
WITH faculty AS (
    SELECT sponsor, person, count(*) OVER (PARTITION BY sponsor) AS people
    FROM teaching_edges JOIN stored_events ON event = transaction_id
    GROUP BY sponsor, person
)
SELECT a.sponsor AS sponsor_a, b.sponsor AS sponsor_b, count(*) AS shared_people,
       a.people AS people_a, b.people AS people_b,
       count(*) / (a.people + b.people - count(*)) AS jaccard
FROM faculty AS a JOIN faculty AS b ON a.person = b.person AND a.sponsor < b.sponsor
GROUP BY a.sponsor, b.sponsor, a.people, b.people
