, contacts AS (
  SELECT DISTINCT id, hash FROM (
    SELECT regexp_replace(user_uuid, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS id,
      lower(regexp_replace(contact_hash, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) AS hash
    FROM customer_contacts
  ) WHERE id <> '' AND replace(hash, '0', '') <> ''
),
users AS (SELECT DISTINCT user_uuid FROM orders WHERE user_uuid IS NOT NULL),
same_person AS (
  WITH RECURSIVE reach AS (
    SELECT DISTINCT id, id AS other FROM contacts
    UNION
    SELECT r.id, b.id FROM reach r JOIN contacts a ON a.id = r.other JOIN contacts b ON b.hash = a.hash
  )
  SELECT * FROM reach
)
SELECT u.user_uuid, coalesce(min(v.user_uuid), u.user_uuid) AS person_uuid, greatest(count(v.user_uuid), 1) AS ids_of_person
FROM users u LEFT JOIN same_person s ON s.id = u.user_uuid LEFT JOIN users v ON v.user_uuid = s.other
GROUP BY u.user_uuid
