-- Accounts per exact home postal code.
SELECT pincode, CAST(COUNT(*) AS BIGINT) AS customers FROM shoppers GROUP BY pincode
