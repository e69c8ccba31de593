-- Every profile's goals and model date as flat columns, for building segments.
WITH listed AS (
    SELECT *, trim(last_model_update, $WHITE_SPACE) AS updated,
           CASE WHEN json_type(secondary_goals) = 'ARRAY'
                THEN [goal FOR goal IN secondary_goals ->> '$$[*]' IF goal IS NOT NULL]
                ELSE [] END AS goals
    FROM $flat_profiles)
SELECT profile_key, exact_id AS customer_id, primary_goal,
       CASE WHEN len(goals) > 0 THEN array_to_string(goals, '|') END AS secondary_goals,
       len(goals)::INT AS goal_count,
       CASE WHEN regexp_full_match(updated, $ISO_DATE)
            THEN try_cast(updated AS TIMESTAMP)::DATE END AS last_model_update
FROM listed
