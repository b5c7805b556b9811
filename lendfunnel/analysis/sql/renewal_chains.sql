WITH RECURSIVE descent(credit_id, root_credit_id, generation, added_lc) AS (
    SELECT credit_id, credit_id, 0, 0::DECIMAL(28, 2)
    FROM credits c
    WHERE NOT EXISTS (FROM credits parent WHERE parent.credit_id = c.old_credit_id)
    UNION ALL
    SELECT c.credit_id, root_credit_id, generation + 1, added_lc + coalesce(additional_lc, 0)
    FROM descent d
    JOIN credits c ON c.old_credit_id = d.credit_id
)
SELECT credit_id, root_credit_id, generation, added_lc, generation IS NULL AS in_loop
FROM credits
LEFT JOIN descent USING (credit_id)
