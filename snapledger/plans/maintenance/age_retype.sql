-- Each stored age after the texts '0' to '149' have become numbers.
WITH ages AS (
    SELECT voter_id, data ->> 'age' AS age, json_type(data, 'age') = 'VARCHAR' AS is_text,
           is_text AND list_contains(range(150)::VARCHAR[], age) AS rewritten
    FROM voters
    WHERE list_contains(json_keys(data), 'age')
)
SELECT voter_id, if(rewritten OR NOT is_text, try_cast(age AS BIGINT), NULL) AS age_number,
       if(is_text AND NOT rewritten, age, NULL) AS age_text, rewritten
FROM ages
