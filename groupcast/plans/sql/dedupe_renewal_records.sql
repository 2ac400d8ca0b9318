-- One copy per record_id (copies are equal in every column).
SELECT DISTINCT * FROM renewal_records
