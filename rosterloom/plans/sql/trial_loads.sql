-- The deliveries that each trial with several loads puts into the store, and when.
SELECT trial, delivery, (run_time || '+00')::TIMESTAMPTZ AS run_time
FROM (VALUES ('no load', NULL, NULL),
             ('one day', 'roster_rows', '2026-01-01 00:00:00'),
             ('two days', 'roster_rows', '2026-01-01 00:00:00'),
             ('two days', 'workbook_files', '2026-01-02 00:00:00'),
             ('overlap', 'roster_rows', '2026-01-01 00:00:00'),
             ('overlap', 'workbook_files', '2026-01-01 00:01:00'),
             ('shifts', 'shift 0', '2026-01-01 00:00:00'),
             ('shifts', 'shift 1', '2026-01-02 00:00:00'),
             ('shifts', 'shift 2', '2026-01-03 00:00:00')) AS listed (trial, delivery, run_time)
