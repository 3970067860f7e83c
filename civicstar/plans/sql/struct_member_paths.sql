-- Members of the nested address struct as plain columns.
WITH s AS (SELECT source_file_name, source_file_row_number, struct_pack(street := struct_pack(line1 := cmte_st1, line2 := cmte_st2),
                  city := cmte_city, region := struct_pack(state := cmte_st, zip := cmte_zip)) AS address
           FROM committee)
SELECT source_file_name, source_file_row_number, address.street.line1 AS line1, address.street.line2 AS line2, address.city AS city,
       address.region.state AS state, address.region.zip AS zip FROM s
