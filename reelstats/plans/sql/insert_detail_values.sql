-- The summary of the window's detail plus the hand-inserted row.
WITH d AS (
  SELECT * FROM ({detailed_report}) w
  UNION ALL
  SELECT 9999::BIGINT, 2::SMALLINT, 5::BIGINT, 1000::BIGINT, 'Zorro Ark', 'Comedy', 2006, 50::SMALLINT,
         'NC-17', 7.99::DECIMAL(4,2), 4.99::DECIMAL(5,2), 3::SMALLINT, 6::SMALLINT
)
{summary_of_d}
