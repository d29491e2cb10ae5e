-- The typed fields and the effective time of each valid record.
-- uses: valid_records
SELECT file_id, line_no, ncid, snapshot_dt,
       record['county_id']::INTEGER AS county_id,
       record['age']::INTEGER AS age,
       record['birth_age']::INTEGER AS birth_age,
       record['birth_year']::INTEGER AS birth_year,
       record['drivers_lic']::BOOLEAN AS drivers_lic,
       record['confidential_ind']::BOOLEAN AS confidential_ind,
       record['registr_dt'] AS registr_dt,
       cardinality(record)::INTEGER AS field_count
FROM valid_records
