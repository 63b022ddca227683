-- Every viewer's profile of people.
-- uses: user_content
SELECT user_id, person, count(*) AS tf, count(DISTINCT title_id) AS titles,
       row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, person)::INTEGER AS person_rank
FROM user_content
GROUP BY user_id, person
