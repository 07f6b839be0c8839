SELECT missing.product_category_name, products,
       known.product_category_name AS variant_of, product_category_name_english AS suggested_english
FROM untranslated_categories AS missing
LEFT JOIN raw_category_translation AS known
    ON product_category_name_english IS NOT NULL
   AND trim(regexp_replace(strip_accents(lower(known.product_category_name)), ' +', ' ', 'g'), ' ')
       = trim(regexp_replace(strip_accents(lower(missing.product_category_name)), ' +', ' ', 'g'), ' ')
WHERE missing.product_category_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY missing.product_category_name ORDER BY variant_of, suggested_english) = 1
