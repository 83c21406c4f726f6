-- uses: target_hours
SELECT * FROM target_hours
