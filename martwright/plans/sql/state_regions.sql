-- The region of each state code.
SELECT unnest(string_split(codes, ' ')) AS state, region
FROM (VALUES
    ('North', 'AC AM AP PA RO RR TO'),
    ('Northeast', 'AL BA CE MA PB PE PI RN SE'),
    ('Central-West', 'DF GO MS MT'),
    ('Southeast', 'ES MG RJ SP'),
    ('South', 'PR RS SC')
) AS listed (region, codes)
