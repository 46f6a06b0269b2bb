-- uses: explode_list
SELECT *, trim(item[if(starts_with(item, 'and '), 4, 1) : if(ends_with(item, ' and'), -4, -1)],
               {white_space}) AS specialization
FROM explode_list
