WITH RECURSIVE links AS (
    SELECT DISTINCT customer_card_no AS card, nullif(delivery_address.contact_number, '') AS contact
    FROM invoices
    WHERE customer_card_no IS NOT NULL
),
reached(card, origin) AS (
    SELECT card, card FROM links
    UNION
    SELECT other.card, origin
    FROM reached
    JOIN links AS own USING (card)
    JOIN links AS other ON other.contact = own.contact AND other.card > origin
),
members AS (SELECT card, min(origin) AS household_id FROM reached GROUP BY card),
sizes AS (
    SELECT household_id, count(DISTINCT card) AS household_cards,
           count(DISTINCT contact) AS household_contacts
    FROM members
    JOIN links USING (card)
    GROUP BY household_id
)
SELECT card AS customer_card_no, sizes.* FROM members JOIN sizes USING (household_id)
