-- uses: parking_versions
-- The current parking equipment of all owners.
SELECT * FROM parking_versions WHERE last_version = 1
