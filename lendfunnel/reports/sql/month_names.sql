SELECT unnest(range(1, 13)) AS month_no,
       unnest(['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto',
               'Septiembre', 'Octubre', 'Noviembre', 'Diciembre']) AS month_name
