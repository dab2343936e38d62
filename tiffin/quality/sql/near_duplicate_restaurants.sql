WITH listings AS (
    SELECT restaurant_id AS id, lower(trim(restaurant_name, ' ')) AS name, lower(trim(city, ' ')) AS place
    FROM raw_restaurants
    WHERE name != '' AND place != ''
),
pairs AS (
    SELECT
        a.id AS restaurant_id_a, b.id AS restaurant_id_b, split(a.name, '') AS one, split(b.name, '') AS other,
        list_distinct(one || other) AS alphabet
    FROM listings AS a JOIN listings AS b ON a.place = b.place AND a.id < b.id
    WHERE abs(length(a.name) - length(b.name)) <= 2 AND levenshtein(a.name, b.name) <= 8
)
-- levenshtein counts bytes, of which a code point has up to four, so each pair is spelt in one-byte letters first.
SELECT
    restaurant_id_a, restaurant_id_b,
    min(levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
    ))::INTEGER AS edits
FROM pairs
GROUP BY restaurant_id_a, restaurant_id_b
HAVING edits <= 2
