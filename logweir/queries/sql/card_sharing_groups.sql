-- uses: stored_requests
WITH RECURSIVE uses AS (
    SELECT DISTINCT custom_field_unprocessed AS card, client FROM stored_requests
    WHERE layout = 'cloudfront_legacy' AND client IS NOT NULL AND custom_field_unprocessed NOT IN ('', '-')
), homes AS (
    FROM uses QUALIFY count(*) OVER (PARTITION BY client) <= 3
), reached AS (
    SELECT card, card AS other FROM uses
    UNION
    SELECT reached.card, b.card FROM reached JOIN homes AS a ON a.card = other JOIN homes AS b USING (client)
), members AS (
    SELECT card, min(other) AS group_card FROM reached GROUP BY card
)
SELECT *
FROM members JOIN (SELECT group_card, count(DISTINCT card) AS group_cards, count(DISTINCT client) AS group_addresses
                   FROM members LEFT JOIN homes USING (card) GROUP BY ALL) USING (group_card)
