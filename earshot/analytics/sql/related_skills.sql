WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY skill_id) AS size
    FROM (SELECT DISTINCT user_id, skill_id FROM user_skills JOIN skills USING (skill_id))
    WHERE user_id IS NOT NULL
), pairs AS (
    SELECT a.skill_id, b.skill_id AS related_skill_id, count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.skill_id <> b.skill_id
    GROUP BY a.skill_id, b.skill_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT skill_id,
       (row_number() OVER (PARTITION BY skill_id ORDER BY similarity DESC, related_skill_id))::INT
           AS rank,
       related_skill_id, shared_users, similarity
FROM pairs
QUALIFY rank <= 5
