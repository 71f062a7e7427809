-- Joining the host's newest version shows that the history adds and removes nothing.
SELECT host.* FROM silver_host host LEFT JOIN host_current newest ON newest.host_id = host.host_id
