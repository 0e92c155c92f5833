-- The balance rows from the batch's last stamp on.
SELECT * FROM ods_balance WHERE tech_load_ts >= (SELECT max(tech_load_ts) FROM stg_balance)
