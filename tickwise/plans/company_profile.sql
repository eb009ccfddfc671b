-- Company profile of code 699990 per exchange, with its sectors.
WITH l AS (SELECT DISTINCT * FROM listings WHERE sec_code = '699990'),
latest AS (SELECT sec_code, source, arg_max({'n': sec_name, 'b': business, 's': sector_name},
                                          (updated_at, sec_name)) AS v
           FROM l GROUP BY ALL),
m AS (SELECT sec_code, list_sort(list(DISTINCT sector_code)) AS members FROM sector_members
      WHERE sec_code = '699990' GROUP BY sec_code)
SELECT latest.sec_code, source, trim(v.n, ' ') AS sec_name, trim(v.b, ' ') AS business,
       v.s AS sector_name, coalesce(m.members, []::VARCHAR[]) AS members
FROM latest LEFT JOIN m USING (sec_code)
