-- uses: stage_finance_heads
SELECT unitpredpr, count(*) AS heads,
       string_agg(
           (personfio || ' (' || shortpath || ')')
               .replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace(chr(13), '&#x0D;'),
           e',\n' ORDER BY personfio, shortpath
       ) AS responsible
FROM stage_finance_heads
WHERE unitpredpr IS NOT NULL
GROUP BY unitpredpr
