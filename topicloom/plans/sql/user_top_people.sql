-- Every viewer's two most frequent people.
-- uses: user_people_scores
SELECT * FROM user_people_scores WHERE person_rank <= 2
