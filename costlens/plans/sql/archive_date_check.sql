SELECT _id."$oid" AS oid, file_name, UsageDate FROM archive_lines
WHERE UsageDate IS NULL
   OR CAST(UsageDate AS VARCHAR) IS DISTINCT FROM strftime(TRY_CAST(try_strptime(regexp_replace(file_name, '\.json$', ''), '%Y-%m-%d') AS DATE), '%Y%m%d')
