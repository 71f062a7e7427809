WITH RECURSIVE holdings AS (
    SELECT DISTINCT listing_id, host_id FROM bronze_listing WHERE 'NaN' NOT IN (listing_id, host_id)
), links AS (
    SELECT DISTINCT own.host_id AS host, other.host_id AS partner
    FROM holdings own JOIN holdings other USING (listing_id)
), reach(host_id, reached) AS (
    SELECT host, partner FROM links
    UNION
    SELECT host_id, partner FROM reach JOIN links ON host = reached
), members AS (
    SELECT host_id, min(reached) AS group_id FROM reach GROUP BY host_id
)
SELECT host_id, group_id, group_hosts, group_listings
FROM members
JOIN (
    SELECT group_id, count(DISTINCT host_id) AS group_hosts, count(DISTINCT listing_id) AS group_listings
    FROM members JOIN holdings USING (host_id)
    GROUP BY group_id
) USING (group_id)
