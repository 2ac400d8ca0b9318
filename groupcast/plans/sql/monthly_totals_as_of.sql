-- uses: renewal_panel
-- source: (SELECT * FROM renewal_records WHERE loaded_at <= TIMESTAMP '2024-04-03 06:00:00')
SELECT * FROM monthly
