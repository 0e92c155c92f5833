-- The table ODS_CORE.holder.
SELECT * FROM ods_holder
